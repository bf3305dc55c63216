"""Jobs that clean the archive and the catalogue before clustering. None modifies its input."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isoclime.operators import screening
from isoclime.operators.profiles import is_complete, to_points, to_profiles
from isoclime.operators.readings import station_coverage
from isoclime.operators.sites import TOLERANCE, merge_sites
from isoclime.plans.stages import QUARANTINE
from isoclime.schemas import MEASURES, MONTHS, PROFILE
from isoclime.session import materialise
from isoclime.sources.folders import Folder
from isoclime.sources.tables import save_table

READINGS = "readings"
NAMES = "names"
CATALOGUE = "catalogue"
REPORT = "report"


def screen_archive(archive: DataFrame, output_path: str) -> DataFrame:
    """Write valid readings to `readings`, and rejected readings with their reason to `quarantine`.

    Writes the `screening_report` for those two tables to `report` and returns it.
    """
    spark = archive.sparkSession
    folder = Folder(archive.sparkSession, output_path)
    screened = screening.screen(archive)
    quarantine = folder / QUARANTINE
    # Write both tables in one pass: partition by reason, then move the valid partition out of quarantine.
    screened.write.partitionBy("reason").parquet(quarantine.path)
    valid_partition = quarantine / f"reason={screening.KEPT}"
    valid_partition.mark_finished()
    valid_partition.move_to(folder / READINGS)

    output_dfs = [
        spark.read.schema(screened.schema).parquet((folder / name).path)
        for name in (READINGS, QUARANTINE)
    ]
    all_readings = DataFrame.union(*output_dfs).fillna(screening.KEPT, "reason")
    return save_table(screening.screening_report(all_readings), (folder / REPORT).path)


def unify_names(archive: DataFrame, output_path: str) -> DataFrame:
    """Write the mapping from spellings to canonical names to `names`, and the renamed archive to `readings`.

    Returns `names` with each station's `merged_readings` and usable `months` in the new archive.
    """
    folder = Folder(archive.sparkSession, output_path)
    name_mapping = save_table(screening.canonical_names(archive), (folder / NAMES).path)
    renamed = save_table(
        screening.rename_stations(archive, name_mapping), (folder / READINGS).path
    )
    coverage = station_coverage(renamed).select("station", "readings", "months")
    coverage = coverage.toDF("canonical", "merged_readings", "months")
    return name_mapping.join(coverage, "canonical").select(
        *name_mapping.columns, "merged_readings", "months"
    )


def merge_catalogue(
    catalogue: DataFrame, output_path: str, tolerance: float = TOLERANCE
) -> DataFrame:
    """Write one profile per site to `catalogue`, passing incomplete profiles through unchanged.

    Writes each complete profile's (station, site, stations, distance) to `report` and returns that table.
    """
    folder = Folder(catalogue.sparkSession, output_path)
    site_members = materialise(
        merge_sites(to_points(catalogue), MONTHS * len(MEASURES), tolerance)
    )
    sites = to_profiles(site_members.filter(F.col("station") == F.col("site")))
    incomplete = catalogue.filter(~is_complete())
    sites.select(*PROFILE.names).union(incomplete.select(*PROFILE.names)).write.parquet(
        (folder / CATALOGUE).path
    )
    return save_table(site_members.drop("features"), (folder / REPORT).path)
