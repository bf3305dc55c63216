"""Find documents that contain a benchmark item, either exactly or within an edit budget.

An item with a budget of k edits is split into k + 1 pieces. Any substring within the budget contains at
least one piece unchanged, so a single Aho-Corasick scan for all pieces has no false negatives. The text
around each hit is then verified with the bit-parallel edit distance of Myers (1999).
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isoclime.llm.text import document_key, unpack_documents, join_findings
from isoclime.session import materialise

# Maximum benchmark characters to broadcast and index at once. Larger benchmarks require multiple scans.
BLOCK_CHARS = 2_000_000
_MATCHES = "array<struct<distance: int, item_id: long>>"


@dataclass(frozen=True)
class EditBudget:
    """Fuzzy match tolerance: `percent` edits per 100 characters of an item, rounded down.

    Items shorter than `min_chars`, such as "Yes", are not evidence of a leak and are ignored.
    """

    percent: int = 10
    min_chars: int = 16

    def __post_init__(self):
        if not 0 <= self.percent < 50 or self.min_chars < 1:
            raise ValueError(f"settings out of range: {self}")


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, budget: EditBudget = EditBudget()
) -> DataFrame:
    """Add `leaks`: the (distance, item_id) of each `benchmark` item found in `text`, sorted by distance.

    `benchmark` has columns (item_id, text). Both sides are case-folded and have whitespace collapsed
    to single spaces. The distance is the minimum number of code point insertions, deletions and
    substitutions needed to turn any substring of the document into the item.

    Returns one row per input row, including duplicates. Null document or item texts never match.
    Duplicate items count once, and an item with a null id is reported with a null `item_id`.
    """
    return unpack_documents(
        _search_benchmark(documents, benchmark, budget), leaks=F.col("leaks")
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, budget: EditBudget = EditBudget()
) -> DataFrame:
    """Return the rows for which `find_leaks` finds no matches, unchanged."""
    return (
        _search_benchmark(documents, benchmark, budget)
        .filter(F.size("leaks") == 0)
        .select("row.*")
    )


def normalise(text: str | None) -> str:
    return " ".join((text or "").casefold().split())


def _search_benchmark(
    documents: DataFrame, benchmark: DataFrame, budget: EditBudget
) -> DataFrame:
    """Return (row, leaks). The last block is searched inline, so a single block needs no join."""
    sc = documents.sparkSession.sparkContext
    blocks = _blocks(benchmark, budget)
    block = sc.broadcast(next(blocks))
    block_results = []
    for items in blocks:
        leak = F.explode(_find_block_leaks(F.col("text"), block, budget)).alias("leak")
        block_results.append(
            materialise(documents.select(document_key(), "text").select("key", leak))
        )
        block.destroy()
        block = sc.broadcast(items)

    rows = documents.select(F.struct("*").alias("row"))
    leaks = _find_block_leaks(F.col("row.text"), block, budget)
    if block_results:
        previous_leaks = (
            reduce(DataFrame.union, block_results)
            .groupBy("key")
            .agg(F.collect_set("leak").alias("found"))
        )
        rows = join_findings(documents, previous_leaks)
        leaks = F.concat(leaks, F.coalesce("found", F.array()))
    return rows.select("row", F.sort_array(leaks).alias("leaks"))


def _blocks(
    benchmark: DataFrame, budget: EditBudget
) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for item_id, text in (
        benchmark.select("item_id", "text").distinct().coalesce(8).toLocalIterator()
    ):
        text = normalise(text)
        if len(text) < budget.min_chars:
            continue
        if block and size + len(text) > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += len(text)
    yield block


def _find_block_leaks(text: Column, block: Broadcast, budget: EditBudget) -> Column:
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = PieceIndex(block.value, budget.percent)
        result_type = pa.list_(
            pa.struct({"distance": pa.int32(), "item_id": pa.int64()})
        )
        for texts in batches:
            yield pa.array(
                [index.search(normalise(text.as_py())) for text in texts], result_type
            )

    return F.arrow_udf(search, _MATCHES)(text)


class BenchmarkItem:
    """A normalised benchmark text with its edit budget."""

    def __init__(self, item_id: int | None, text: str, percent: int):
        self.id = item_id
        self.text = text
        self.edits = len(text) * percent // 100

    def pieces(self) -> Iterator[tuple[int, int, tuple[int, int, int]]]:
        """Yield the start and stop of each piece, with the (start, stop, edits) of its group.

        Adjacent pieces form groups of two, or three at the end. By the pigeonhole principle, a
        substring within the budget matches at least one group with fewer edits than it has pieces.
        """
        num_pieces = self.edits + 1
        bounds = [i * len(self.text) // num_pieces for i in range(num_pieces + 1)]
        group_starts = range(0, max(num_pieces - 1, 1), 2)
        for group_start, group_stop in zip(
            group_starts, [*group_starts[1:], num_pieces]
        ):
            for i in range(group_start, group_stop):
                yield bounds[i], bounds[i + 1], (
                    bounds[group_start],
                    bounds[group_stop],
                    group_stop - group_start - 1,
                )

    def distance(self, start: int, stop: int, passage: str) -> int:
        """Return the minimum edit distance from `text[start:stop]` to any substring of `passage`.

        `vp` and `vn` are bit vectors, with one bit per item character, marking the +1 and -1 vertical
        deltas in a column of the distance matrix. `hp` and `hn` mark the horizontal deltas.
        """
        char_masks = self._places
        mask = (1 << stop - start) - 1
        high_bit = 1 << stop - start - 1
        vp, vn = mask, 0
        min_distance = distance = stop - start
        for character in passage:
            eq = char_masks.get(character, 0) >> start & mask
            diagonal = ((eq & vp) + vp ^ vp) | eq | vn
            hp, hn = vn | ~(diagonal | vp), vp & diagonal
            if hp & high_bit:
                distance += 1
            elif hn & high_bit:
                distance -= 1
                min_distance = min(min_distance, distance)
            vp = (hn << 1 | ~(diagonal | hp << 1)) & mask
            vn = hp << 1 & diagonal & mask
        return min_distance

    @cached_property
    def _places(self) -> Mapping[str, int]:
        char_masks = defaultdict(int)
        for position, character in enumerate(self.text):
            char_masks[character] |= 1 << position
        return char_masks


class PieceIndex:
    """An Aho-Corasick index over the pieces of a block of benchmark items."""

    def __init__(self, items: Sequence[tuple[int | None, str]], percent: int):
        postings_by_piece = defaultdict(list)
        for item in (BenchmarkItem(item_id, text, percent) for item_id, text in items):
            for start, stop, group in item.pieces():
                postings_by_piece[item.text[start:stop]].append((item, stop, group))
        self._automaton = ahocorasick.Automaton()
        for piece, postings in postings_by_piece.items():
            self._automaton.add_word(piece, postings)
        self._automaton.make_automaton()

    def search(self, text: str) -> list[tuple[int, int | None]]:
        """Return (distance, item_id) for each item that matches a substring of `text` within its budget."""
        matches = []
        for item, windows in self._windows(text).items():
            distance = min(
                item.distance(0, len(item.text), text[low:high])
                for low, high in windows
            )
            if distance <= item.edits:
                matches.append((distance, item.id))
        return matches

    def _windows(self, text: str) -> dict[BenchmarkItem, list[tuple[int, int]]]:
        """Return the candidate match windows for each item.

        A hit must first match its short group of pieces, which filters out most false positives.
        Overlapping windows are merged, so a text that repeats a piece many times is only verified once.
        """
        windows = {}
        for end, postings in self._automaton.iter(text) if len(self._automaton) else ():
            for item, piece_stop, (start, stop, edits) in postings:
                offset = end + 1 - piece_stop
                low = max(offset - item.edits, 0)
                high = offset + len(item.text) + item.edits
                item_windows = windows.get(item, [])
                if (
                    item_windows
                    and item_windows[-1][0] <= low
                    and high <= item_windows[-1][1]
                ):
                    continue
                if (
                    item.distance(
                        start,
                        stop,
                        text[max(offset + start - edits, 0) : offset + stop + edits],
                    )
                    > edits
                ):
                    continue
                while item_windows and low <= item_windows[-1][1]:
                    low = min(low, item_windows[-1][0])
                    high = max(high, item_windows.pop()[1])
                item_windows.append((low, high))
                windows[item] = item_windows
        return windows
