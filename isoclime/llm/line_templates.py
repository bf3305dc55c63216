"""Drop boilerplate lines, including those that differ in dates, counters, names or other variable fields.

Lines are parsed as in a log parser (He et al., "Drain", 2017), but using token frequencies, so the
result doesn't depend on row order:

1. Tokens containing a digit, `@` or `://` are masked as `<*>`, producing the line's *shape*.
2. A fixed-depth tree routes each shape to a *leaf* by its token count and leading tokens.
3. Within a leaf, tokens are counted by position. Tokens much rarer than the rest of their line
   are treated as variable fields and also masked as `<*>`, producing the line's *template*.

A template is recurring if it appears in enough documents. A *passage* is a run of one or more lines
that is too long to repeat by chance. It is dropped if all of its lines appear in earlier documents.

Lines are only tokenised if their leaf is large enough to contain a recurring template. Passages
are compared by 64-bit hash to avoid shuffling their text.
"""

from collections.abc import Callable
from dataclasses import dataclass
from string import whitespace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isoclime.llm.text import SPACES, document_key, let, unpack_documents, join_findings
from isoclime.operators.grouping import (
    fits_broadcast,
    skew_aware_join,
    with_group_aggregates,
)
from isoclime.session import materialise
from isoclime.sources.folders import new_work_folder
from isoclime.sources.tables import save_table

WILDCARD = "<*>"
_VARIABLE_FIELD_PATTERN = f"(?<![^{SPACES}])[^{SPACES}]*?(?:[0-9@]|://)[^{SPACES}]*"


@dataclass(frozen=True)
class TemplateTree:
    """Settings for line parsing and boilerplate detection.

    depth: number of leading tokens used to route a line. These are only generalised by masking.
    similarity: minimum fraction of a line's remaining tokens that its template must keep.
    min_documents: minimum number of distinct documents for a template to count as recurring.
    min_length: templates with fewer characters, such as "Yes.", are considered short.
    passage_tokens: a run of duplicate lines with more tokens is a passage. Its lines are compared by
        shape if at least the `similarity` fraction of their tokens is unmasked, and otherwise verbatim.
    short_documents: minimum number of documents for a short template, even if `min_documents` is
        lower, because a few documents can share a short template by chance.
    """

    depth: int = 2
    similarity: float = 0.6
    min_documents: int = 10
    min_length: int = 15
    passage_tokens: int = 50
    short_documents: int = 10

    def __post_init__(self):
        sizes = self.depth, self.min_length, self.passage_tokens, self.short_documents
        if min(sizes) < 1 or not 0 < self.similarity <= 1 or self.min_documents < 2:
            raise ValueError(f"settings out of range: {self}")


def find_recurring_lines(
    documents: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Return each line with a recurring template: its document `key`, zero-based `line` number,
    `template`, the number of `documents` containing the template, and the key of the `first` of them.
    """
    shapes = _parse_lines(documents, tree)
    return _match_recurring_templates(
        shapes, _materialize_hashed_lines(shapes, tree), tree
    ).drop("place")


def drop_template_lines(
    documents: DataFrame,
    tree: TemplateTree = TemplateTree(),
    keep_first: bool = False,
    count_column: str | None = "lines_dropped",
    spare_copies: bool = False,
    near_copies: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Remove lines with recurring templates from `text`, and add the dropped count as `count_column`, if set.

    With `keep_first`, a template's lines are kept in the document with the smallest id that contains it.
    Use this before near-duplicate removal, or a heavily duplicated text is removed from every copy.

    A passage that appears in too few documents to be boilerplate is treated as content: it is kept in the
    first document and dropped from the rest. Blank lines and dropped boilerplate do not break a passage.

    Dropping lines from a duplicate would leave a fragment that no longer resembles the original. With
    `spare_copies`, lines kept in the first document are therefore also kept in its duplicates, which are
    left to near-duplicate removal. Duplicates are identical texts, plus those grouped by `near_copies`,
    which takes (key, text) rows and assigns each key a `component`, like `simhash.text_components`. They
    must be grouped both before and after cleaning, so that no preserved line survives near-duplicate
    removal in a second document.

    Lines are split on LF, and retained lines are unchanged. Returns one row per input row: a null text
    stays null, and a text with all lines dropped becomes empty. Rows with the same id and text count
    as one document and get the same result. Null ids sort first.
    """
    shapes = _parse_lines(documents, tree)
    hashed_lines = _materialize_hashed_lines(shapes, tree)
    lines = _match_recurring_templates(shapes, hashed_lines, tree)
    if keep_first:
        lines = lines.filter(_is_later_occurrence(spare_copies))
    else:
        lines = lines.drop("first")
    boilerplate = lines.drop("template", "documents").withColumns(
        {"tokens": F.lit(0), "boilerplate": F.lit(True)}
    )
    duplicate_lines = _find_duplicate_lines(hashed_lines, spare_copies).withColumn(
        "boilerplate", F.lit(False)
    )
    repeated_lines = duplicate_lines.unionByName(boilerplate, allowMissingColumns=True)
    if spare_copies and near_copies:
        lines_to_drop = _find_lines_to_drop_preserving_near_duplicates(
            documents.select(document_key(), "text"), repeated_lines, tree, near_copies
        )
    else:
        lines_to_drop = _find_lines_to_drop(repeated_lines, tree)
    extra_columns = (
        {count_column: F.coalesce(F.array_size("dropped"), F.lit(0))}
        if count_column
        else {}
    )
    return unpack_documents(
        join_findings(documents, lines_to_drop),
        text=_remove_dropped_lines(F.col("row.text")),
        **extra_columns,
    )


def _remove_dropped_lines(text: Column) -> Column:
    def join_retained_lines(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "dropped"
        )
        return F.array_join(
            F.transform(retained_indices, lambda index: lines[index]), "\n"
        )

    return F.when(F.col("dropped").isNull(), text).otherwise(
        let(F.split(text, "\n"), join_retained_lines)
    )


def _parse_lines(documents: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return (key, place, line, text, shape, tokens, leaf, shape_id) for each non-blank line.

    `line` is the index among all lines of a document, and `place` the index among its non-blank lines.
    """
    # Select the key separately from the generator, or the whole text would be rehashed for every line.
    keyed = documents.select(document_key(), "text")
    numbered = F.transform(
        F.split("text", "\n"),
        lambda text, line: F.struct(line.alias("line"), text.alias("text")),
    )
    non_blank = F.posexplode(
        F.filter(numbered, lambda line: F.btrim(line["text"], F.lit(whitespace)) != "")
    )
    lines = keyed.select("key", non_blank.alias("place", "own")).select(
        "key", "place", "own.*"
    )
    # Wrap the shape in a generator so it is computed once instead of in every filter that uses it.
    shapes = lines.withColumn("shape", F.explode(F.array(_mask_fields(F.col("text")))))
    # A standalone number or address has no surrounding text to form a template, so require an exact match.
    is_bare_value = _is_short("shape", tree) & ~F.col("shape").rlike(r"\p{L}")
    shape = F.when(is_bare_value, _normalise_whitespace(F.col("text"))).otherwise(
        F.col("shape")
    )
    shapes = shapes.withColumn("shape", F.explode(F.array(shape)))
    num_spaces = F.octet_length("shape") - F.octet_length(
        F.replace("shape", F.lit(" "))
    )
    leaf = F.xxhash64("tokens", F.substring_index("shape", " ", tree.depth))
    return shapes.withColumn("tokens", num_spaces + 1).withColumns(
        {"leaf": leaf, "shape_id": F.xxhash64("shape")}
    )


def _materialize_hashed_lines(shapes: DataFrame, tree: TemplateTree) -> DataFrame:
    """Materialise the lines with their text replaced by a `wording` hash."""
    num_bytes = F.octet_length("shape")
    num_tokens = F.col("tokens")
    num_masked = (
        num_bytes - F.octet_length(F.replace("shape", F.lit(WILDCARD)))
    ) / len(WILDCARD)
    # Rows of different numbers share a shape but are not duplicates.
    compare_by_shape = num_tokens - num_masked >= _min_matching_tokens(num_tokens, tree)
    line_hash = F.when(compare_by_shape, F.col("shape_id")).otherwise(
        F.xxhash64(_normalise_whitespace(F.col("text")))
    )
    return _materialize_lines(
        shapes.select(
            "key", "line", "place", "tokens", "leaf", line_hash.alias("wording")
        )
    )


def _materialize_lines(df: DataFrame) -> DataFrame:
    return save_table(df, new_work_folder(df.sparkSession, "lines").path)


def _match_recurring_templates(
    shapes: DataFrame, hashed_lines: DataFrame, tree: TemplateTree
) -> DataFrame:
    frequent_leaves = materialise(
        hashed_lines.groupBy("leaf")
        .count()
        .filter(F.col("count") >= tree.min_documents)
        .select("leaf")
    )
    candidates = materialise(
        skew_aware_join(
            shapes.drop("text", "tokens"), frequent_leaves, ["leaf"], "left_semi"
        )
    )
    templates = materialise(_mine_templates(candidates, tree))
    parsed = skew_aware_join(
        candidates.drop("shape"), templates, ["leaf", "shape_id"]
    ).drop("leaf", "shape_id")

    template_stats = parsed.groupBy("template").agg(
        F.countDistinct("key").alias("documents"), F.min("key").alias("first")
    )
    is_chance_match = _is_short("template", tree) & (
        F.col("documents") < tree.short_documents
    )
    recurring = materialise(
        template_stats.filter(
            (F.col("documents") >= tree.min_documents) & ~is_chance_match
        )
    )
    return skew_aware_join(parsed, recurring, ["template"]).select(
        "key", "line", "place", "template", "documents", "first"
    )


def _find_duplicate_lines(hashed_lines: DataFrame, spare_copies: bool) -> DataFrame:
    """Return (key, line, place, tokens, first) for lines that also appear in an earlier document."""
    duplicate_hashes = materialise(
        hashed_lines.groupBy("wording").count().filter("count > 1").select("wording")
    )
    lines = skew_aware_join(hashed_lines, duplicate_hashes, ["wording"], "left_semi")
    with_first_key = with_group_aggregates(
        lines, ["wording"], "key", first=(F.min, "key")
    )
    return with_first_key.filter(_is_later_occurrence(spare_copies)).select(
        "key", "line", "place", "tokens", "first"
    )


def _find_lines_to_drop(repeated_lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return (key, dropped) with the line numbers of repeated lines that are boilerplate or part of a passage."""
    # Deduplicate rows before the shuffle. Later steps reuse its partitioning and need no further shuffle.
    document_lines = F.collect_set(
        F.struct("line", "place", "tokens", "boilerplate")
    ).alias("own")
    run_id = F.col("place") - F.dense_rank().over(
        Window.partitionBy("key").orderBy("place")
    )
    lines = (
        repeated_lines.groupBy("key")
        .agg(document_lines)
        .select("key", F.inline("own"))
        .withColumn("run", run_id)
    )
    lines = lines.withColumn(
        "passage",
        F.sum("tokens").over(Window.partitionBy("key", "run")) > tree.passage_tokens,
    )
    return materialise(
        lines.filter("boilerplate OR passage")
        .groupBy("key")
        .agg(F.collect_set("line").alias("dropped"))
    )


def _find_lines_to_drop_preserving_near_duplicates(
    texts: DataFrame,
    repeated_lines: DataFrame,
    tree: TemplateTree,
    near_copies: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Like `_find_lines_to_drop`, but preserve a line in near-duplicates of the document that keeps it.

    Dropping other lines can make near-duplicates diverge, so groups are split until the cleaned texts
    of each group form a single component.
    """
    repeated_lines = _materialize_lines(repeated_lines)
    groups = _find_non_identical_groups(near_copies(texts))
    while not groups.isEmpty():
        lines_to_drop = _find_lines_to_drop(
            _filter_cross_group_repeats(repeated_lines, groups), tree
        )
        members = skew_aware_join(
            skew_aware_join(texts, groups, ["key"]), lines_to_drop, ["key"], "left"
        )
        cleaned = members.select(
            F.struct("key", "component"), _remove_dropped_lines(F.col("text"))
        ).toDF("key", "text")
        subgroups = near_copies(cleaned).select(
            "key.*", F.col("component").alias("part")
        )
        if (
            subgroups.groupBy("component")
            .agg((F.min("part") != F.max("part")).alias("split"))
            .filter("split")
            .isEmpty()
        ):
            return lines_to_drop
        groups = _find_non_identical_groups(
            subgroups.select("key", F.xxhash64("component", "part").alias("component"))
        )
    return _find_lines_to_drop(repeated_lines, tree)


def _find_non_identical_groups(members: DataFrame) -> DataFrame:
    """Return (key, component) for components with more than one distinct text."""
    non_identical = members.groupBy("component").agg(
        (F.min("key.text_hash") != F.max("key.text_hash")).alias("varied")
    )
    non_identical = materialise(non_identical.filter("varied").select("component"))
    return _materialize_lines(
        skew_aware_join(members, non_identical, ["component"], "left_semi")
        .select("key", "component")
        .distinct()
    )


def _filter_cross_group_repeats(
    repeated_lines: DataFrame, groups: DataFrame
) -> DataFrame:
    """Exclude repeated lines whose `first` document is in the same group as their own document."""
    can_broadcast = fits_broadcast(groups)
    repeated_lines = skew_aware_join(
        repeated_lines, groups, ["key"], "left", can_broadcast
    )
    repeated_lines = skew_aware_join(
        repeated_lines, groups.toDF("first", "source"), ["first"], "left", can_broadcast
    )
    return repeated_lines.filter("(component = source) IS NOT TRUE")


def _is_later_occurrence(spare_copies: bool) -> Column:
    return F.expr(
        "key.text_hash != first.text_hash" if spare_copies else "key != first"
    )


def _is_short(column: str, tree: TemplateTree) -> Column:
    # Measure only a prefix to avoid another pass over the whole line.
    return F.length(F.left(column, F.lit(tree.min_length))) < tree.min_length


def _mask_fields(line: Column) -> Column:
    """Mask the line's variable fields and normalise its whitespace."""
    masked = _normalise_whitespace(
        F.regexp_replace(line, _VARIABLE_FIELD_PATTERN, WILDCARD)
    )
    # Most prose lines already equal their shape, and checking that is much cheaper than computing it.
    needs_rewrite = (
        line.rlike(r"[0-9@\x09-\x0D]") | line.contains("  ") | line.contains("://")
    )
    return F.when(needs_rewrite, masked).otherwise(F.trim(line))


def _normalise_whitespace(line: Column) -> Column:
    return F.trim(F.regexp_replace(line, f"[{SPACES}]+", " "))


def _min_matching_tokens(num_tokens: Column, tree: TemplateTree) -> Column:
    return F.ceil(num_tokens * F.lit(tree.similarity).cast("decimal(7, 6)")).cast("int")


def _mine_templates(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return (leaf, shape_id, template) for shapes whose template may be recurring.

    A token's *support* is the number of lines in the leaf that have it at the same position. A line's
    *baseline support* is the support reached by the `similarity` fraction of its tokens. Tokens with at
    most half the baseline are variable fields. Both scale with the corpus, so the rule works at any size.
    """
    shapes = materialise(lines.groupBy("leaf", "shape_id", "shape").count())
    tokens = shapes.select(
        "leaf",
        "shape_id",
        "count",
        F.posexplode(F.split("shape", " ")).alias("position", "token"),
    )
    tokens = tokens.filter(F.col("position") >= tree.depth).withColumn(
        "slot", F.xxhash64("leaf", "position", "token")
    )
    # Prune rare tokens (the majority in prose): they are variable fields at any baseline high enough to recur.
    support_counts = tokens.groupBy("slot").agg(F.sum("count").alias("support"))
    frequent_tokens = skew_aware_join(
        tokens,
        materialise(support_counts.filter(2 * F.col("support") > tree.min_documents)),
        ["slot"],
    )
    sorted_by_support = F.sort_array(
        F.collect_list(F.struct("support", "position")), asc=False
    ).alias("frequent")
    shapes_with_support = shapes.join(
        frequent_tokens.groupBy("leaf", "shape_id").agg(sorted_by_support),
        ["leaf", "shape_id"],
        "left",
    )

    def build_template(words: Column) -> Column:
        baseline_support = F.get(
            "frequent", _min_matching_tokens(F.size(words) - tree.depth, tree) - 1
        )["support"]
        constant_positions = F.filter(
            "frequent", lambda token: 2 * token["support"] > baseline_support
        )["position"]
        retained_positions = F.concat(
            F.sequence(F.lit(0), F.lit(tree.depth - 1)),
            F.sort_array(constant_positions),
        )
        generalised = F.when(
            baseline_support >= tree.min_documents,
            let(
                retained_positions,
                lambda positions: _mask_other_positions(words, positions),
            ),
        )
        return F.when(F.size(words) <= tree.depth, F.col("shape")).otherwise(
            generalised
        )

    template = F.explode(
        F.array_compact(F.transform(F.array(F.split("shape", " ")), build_template))
    )
    return shapes_with_support.select("leaf", "shape_id", template.alias("template"))


def _mask_other_positions(words: Column, positions: Column) -> Column:
    """Join `words`, replacing those not at `positions` with wildcards. `positions` must ascend from 0."""

    def append_wildcards(position: Column, index: Column) -> Column:
        num_wildcards = (
            F.coalesce(F.get(positions, index + 1), F.size(words)) - position - 1
        )
        return F.concat(words[position], F.repeat(F.lit(f" {WILDCARD}"), num_wildcards))

    return F.array_join(F.transform(positions, append_wildcards), " ")
