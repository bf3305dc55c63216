"""Replace PII and secrets with realistic surrogates.

Unlike a placeholder, a surrogate keeps the text natural: it preserves the kind, format, script and
gender of the original. Entities map one-to-one to surrogates across the corpus, so references
stay consistent.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isoclime.llm.entities import (
    extract_entities,
    mention_pattern,
    extract_person_names,
)
from isoclime.llm.surrogates import format_surrogate, interleave, propose_surrogate
from isoclime.llm.text import document_key, unpack_documents, join_findings
from isoclime.operators.grouping import skew_aware_join
from isoclime.session import materialise
from isoclime.sources.folders import new_work_folder
from isoclime.sources.tables import save_table

MAX_ATTEMPTS = 64


def replace_personal_data(documents: DataFrame, key: str | bytes) -> DataFrame:
    """Replace PII in `text`, and add `n_replaced` and the sorted, distinct `kinds` that were replaced.

    Covers email, IP and MAC addresses, IBANs, phone, card and social security numbers, passwords,
    keys and the parts of person names; see `entities` for the detection rules. The result is deterministic
    for a given corpus and `key`. The key can be recovered from query plans and event logs.

    Returns one row per input row, including duplicates and null ids. A text without mentions is
    unchanged, and a null text stays null.
    """
    # Wrap `people` in a generator so it is computed once per text.
    with_names = documents.select(
        document_key(),
        "text",
        F.explode(F.array(extract_person_names(F.col("text")))).alias("people"),
    )
    extracted = with_names.select(
        "key",
        F.posexplode(extract_entities(F.col("text"), F.col("people"))).alias(
            "place", "entity"
        ),
    )
    mentions = materialise(extracted.select("key", "place", "entity.*"))

    replacements = skew_aware_join(
        mentions, assign_surrogates(mentions, key), ["kind", "value"]
    )
    sorted_entities = F.sort_array(
        F.collect_set(F.struct("place", "kind", "surrogate"))
    ).alias("entities")
    rows = join_findings(
        documents, materialise(replacements.groupBy("key").agg(sorted_entities))
    )

    text = F.col("row.text")
    has_mentions = F.col("entities").isNotNull()
    rows = rows.withColumn(
        "pattern",
        F.explode(
            F.array(F.when(has_mentions, mention_pattern(extract_person_names(text))))
        ),
    )
    formatted = F.zip_with(
        F.regexp_extract_all(text, F.col("pattern"), 0), "entities", _format_replacement
    )
    return unpack_documents(
        rows,
        text=F.when(
            has_mentions, interleave(F.split(text, F.col("pattern")), formatted)
        ).otherwise(text),
        n_replaced=F.coalesce(F.array_size("entities"), F.lit(0)),
        kinds=F.coalesce(F.sort_array(F.array_distinct("entities.kind")), F.array()),
    )


def assign_surrogates(entities: DataFrame, key: str | bytes) -> DataFrame:
    """Return (kind, value, surrogate) for each distinct (kind, value) in `entities`.

    Each pass generates a candidate for every unassigned entity. A candidate is rejected if it collides
    with any entity's real value or an assigned surrogate. If several entities get the same candidate,
    it is assigned to the smallest (kind, value).
    """
    if not key:
        raise ValueError("surrogates need a key")
    key = key.encode() if isinstance(key, str) else key
    folder = new_work_folder(entities.sparkSession, "surrogates")
    pending = save_table(
        entities.select("kind", "value").distinct(), (folder / "entities").path
    )
    reserved = pending.select(F.col("value").alias("surrogate"))
    assignments = []

    for attempt in range(MAX_ATTEMPTS):
        candidates = materialise(
            pending.withColumn(
                "surrogate",
                propose_surrogate(F.col("kind"), F.col("value"), key, attempt),
            )
        )
        # Later passes have few candidates, so the reserved values are scanned but not shuffled.
        collisions = skew_aware_join(
            reserved, candidates.select("surrogate"), ["surrogate"], "left_semi"
        ).select("surrogate")
        by_surrogate = candidates.select(
            "surrogate", F.struct("kind", "value").alias("entity")
        )
        by_surrogate = by_surrogate.unionByName(
            collisions, allowMissingColumns=True
        ).groupBy("surrogate")
        availability = by_surrogate.agg(
            F.min("entity").alias("entity"),
            F.every(F.col("entity").isNotNull()).alias("free"),
        )
        assigned = save_table(
            availability.filter("free").select("entity.*", "surrogate"),
            (folder / f"settled-{attempt}").path,
        )

        assignments.append(assigned)
        reserved = reserved.union(assigned.select("surrogate"))
        if assigned.count() == pending.count():
            return reduce(DataFrame.union, assignments)
        unassigned = pending.join(assigned, ["kind", "value"], "left_anti")
        pending = save_table(unassigned, (folder / f"pending-{attempt}").path)
    raise RuntimeError(
        f"{pending.count()} entities found no free surrogate in {MAX_ATTEMPTS} attempts"
    )


def _format_replacement(mention: Column, entity: Column) -> Column:
    return format_surrogate(mention, entity["kind"], entity["surrogate"])
