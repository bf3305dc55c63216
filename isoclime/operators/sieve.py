"""Filter a large table by the keys of another at scan time, without shuffling it.

A key set too large to broadcast is encoded as a Bloom filter, which uses a few bits per key regardless
of key length. All bits for a key are in one 64-bit word, so a membership test is a single lookup.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isoclime.operators.grouping import fits_broadcast, skew_aware_join
from isoclime.session import materialise

# Maximum broadcast filter size. It fits 64 million keys at `BITS_PER_KEY`; more keys raise the false positive rate.
FILTER_BYTES = 256 << 20
BITS_PER_KEY = 32
_BITS_SET = 5
_WORDS_PER_ROW = 64


class KeyFilter:
    """Filter rows against `keys`, a materialised DataFrame whose columns form the join key. Null keys never match."""

    def __init__(self, keys: DataFrame):
        self._keys = keys
        self._small = fits_broadcast(keys)
        if not self._small:
            self._words = min(
                keys.count() * BITS_PER_KEY // 64 + _WORDS_PER_ROW, FILTER_BYTES // 8
            )
            words_df = keys.groupBy(self._row(), self._word().alias("word")).agg(
                F.bit_or(self._bits()).alias("bits")
            )
            bits_by_word = F.map_from_entries(F.collect_list(F.struct("word", "bits")))
            sparse_filter_df = words_df.groupBy("filter_row").agg(
                bits_by_word.alias("set")
            )
            word_array = F.transform(
                F.lit(list(range(_WORDS_PER_ROW))),
                lambda word_index: F.col("set")[word_index],
            )
            self._filter = materialise(
                sparse_filter_df.select("filter_row", word_array.alias("filter_words"))
            )

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return all rows with a matching key. If the Bloom filter is used, the false positive rate is about 0.1%."""
        if self._small:
            return skew_aware_join(
                df, self._keys, self._keys.columns, "left_semi", small=True
            )
        return self._filtered(df, passed=True)

    def without(self, df: DataFrame) -> DataFrame:
        """Return the rows with no matching key (an exact anti join). At most the candidate rows are shuffled."""
        if self._small:
            return skew_aware_join(
                df, self._keys, self._keys.columns, "left_anti", small=True
            )
        false_positives = skew_aware_join(
            self.candidates(df),
            self._keys,
            self._keys.columns,
            "left_anti",
            small=False,
        )
        return self._filtered(df, passed=False).unionByName(false_positives)

    def _filtered(self, df: DataFrame, passed: bool) -> DataFrame:
        probed_df = df.select("*", self._row()).join(
            F.broadcast(self._filter), "filter_row", "left"
        )
        might_contain = (
            F.col("filter_words")[self._word()]
            .bitwiseAND(self._bits())
            .eqNullSafe(self._bits())
        )
        return probed_df.filter(might_contain == passed).select(*df.columns)

    def _place(self) -> Column:
        return F.pmod(F.xxhash64(*self._keys.columns), F.lit(self._words))

    def _row(self) -> Column:
        return F.floor(self._place() / _WORDS_PER_ROW).alias("filter_row")

    def _word(self) -> Column:
        return (self._place() % _WORDS_PER_ROW).cast("int")

    def _bits(self) -> Column:
        key_hash = F.hash(*self._keys.columns)
        one = F.lit(1).cast("long")
        bitmask = F.lit(0).cast("long")
        for i in range(_BITS_SET):
            # Shifting a long uses only the lowest six bits of the shift amount.
            bitmask = bitmask.bitwiseOR(
                F.call_function("shiftleft", one, F.shiftright(key_hash, 6 * i))
            )
        return bitmask
