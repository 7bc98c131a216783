"""The roll build: raw files in, ``properties``, ``owners`` and ``map_dots`` out.

:class:`RollBuild` declares every stage as a lazy DataFrame over one folder of
landed raw tables. The three published tables are materialised once per
session (checkpointed to the session's shared checkpoint folder when it names
one) and shared by every report served from them.
"""

from __future__ import annotations

import logging
import threading
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.config import DEFAULT_RULES, RollRules
from lotline.functions.parcels import guard_required
from lotline.operators import assessment as av
from lotline.operators import buildings, geocode, owners, quality, quarantine, staging
from lotline.session import materialize
from lotline.sources.raw import RollSources

BUILD_COLUMNS = staging.PROPERTY_COLUMNS + ("geocode_pass",)

# Reports are part of a build's result: without logging set up, they go to standard error.
log = logging.getLogger(__name__)
log.setLevel(logging.INFO)
if not log.hasHandlers():
    log.addHandler(logging.StreamHandler())


class BuildGateError(RuntimeError):
    """A quality gate of the build failed; nothing was published."""


class RollBuild:
    """Every stage of one build over a folder of raw tables.

    Stages are lazy. The ingested inputs (staged roll, assessment parcels,
    coordinates) are persisted once; ``properties``, ``owners`` and ``map_dots``
    are checkpointed, cutting the build's long lineage. Use :func:`roll_build` to share one instance per session
    and folder.

    Bad raw rows stop a build. With ``set_aside``, a fresh folder, they are written there instead, whole and with
    their problems, and the build goes on without them.
    """

    def __init__(
        self, spark: SparkSession, tables_dir: str, rules: RollRules = DEFAULT_RULES, set_aside: str | None = None
    ):
        self.set_aside = set_aside
        self.spark = spark
        self.tables_dir = tables_dir
        self.rules = rules
        self.sources = RollSources(spark, tables_dir)
        self._lock = threading.Lock()

    # --- raw and staged ------------------------------------------------------
    @property
    def landed_supplemental(self) -> DataFrame:
        return staging.union_sources({"TC1": self.sources.tc1, "TC2": self.sources.tc2})

    @cached_property
    def judged(self) -> DataFrame:
        """All raw rows with their problems; those that have any are written to ``set_aside``."""
        judged = materialize(quarantine.judge_rows(self.landed_supplemental, self.sources.assessment_lines))
        refused = judged.filter(F.size("problems") > 0)
        refused.write.parquet(self.set_aside)
        log.warning("raw rows set aside in %s: %s", self.set_aside, refused.count())
        return judged

    @property
    def raw_supplemental(self) -> DataFrame:
        return quarantine.accepted_supplemental(self.judged) if self.set_aside else self.landed_supplemental

    @property
    def assessment_lines(self) -> DataFrame:
        return quarantine.accepted_lines(self.judged) if self.set_aside else self.sources.assessment_lines

    @cached_property
    def staged(self) -> DataFrame:
        """Staged supplemental rows, computed once (the merge and the gates share them)."""
        return materialize(staging.stage_supplemental(self.raw_supplemental, self.rules), cut_lineage=False)

    @cached_property
    def assessment(self) -> DataFrame:
        """Typed assessment parcels, computed once."""
        return materialize(av.ingest_assessment(self.assessment_lines), cut_lineage=False)

    @property
    def assessment_counts(self) -> DataFrame:
        return av.assessment_line_counts(self.assessment_lines)

    @cached_property
    def coordinates(self) -> DataFrame:
        """One cleaned point per BBL, computed once."""
        return materialize(geocode.ingest_coordinates(self.sources.coordinate_pages, self.rules), cut_lineage=False)

    # --- merge and geocode ---------------------------------------------------
    @cached_property
    def merged(self) -> DataFrame:
        """Both rolls joined once, with the final flag and the reasons for it; geocoding and all merge reports read it."""
        return materialize(av.finalize_eligibility(av.merge_rolls(self.staged, self.assessment), self.rules))

    @property
    def geocoded(self) -> DataFrame:
        return geocode.geocode(self.merged, self.coordinates, self.rules)

    # --- published tables ----------------------------------------------------
    @cached_property
    def properties(self) -> DataFrame:
        """The final parcel table; a null required column fails the job."""
        checked = guard_required(self.geocoded, quality.REQUIRED_PROPERTY_COLUMNS)
        return materialize(checked.select(*BUILD_COLUMNS))

    @cached_property
    def owners(self) -> DataFrame:
        return materialize(owners.build_owners(self.properties))

    @cached_property
    def map_dots(self) -> DataFrame:
        return materialize(buildings.build_map_dots(self.properties, self.rules))

    # --- gates ---------------------------------------------------------------
    def reconcile(self) -> DataFrame:
        return quality.reconcile_counts(
            self.raw_supplemental, self.staged, self.assessment_counts, self.assessment,
            self.sources.coordinate_pages, self.coordinates, self.rules,
        )

    def log_merge_reports(self) -> None:
        """Log the easement count, the overlap of the two rolls, exemption coverage and the merge summary."""
        self.check_assessment_count()
        log.info("overlap: %s", quality.overlap_report(self.staged, self.assessment).first().asDict())
        log.info("exemption coverage: %s", quality.exemption_coverage(self.merged, self.rules).first().asDict())
        for row in quality.merge_summary(self.merged).collect():
            log.info("merge summary: %s", row.asDict())

    def warn_on_coverage(self) -> None:
        """Log the cumulative coverage after each pass; warn when the total is under target."""
        for row in quality.geocode_progress(self.properties).collect():
            log.info("geocode pass %s: %s of %s rows have a point", row["geocode_pass"], row["cumulative"], row["total_rows"])
        overall = quality.geocode_coverage(self.properties, self.rules).filter(F.col("borough") == "ALL").first()
        if overall is not None and overall["below_target"]:
            log.warning("geocode coverage %s%% is under the %s%% target", overall["pct"], self.rules.coverage_target_pct)

    def warn_on_coordinate_count(self) -> None:
        """Warn when the cleaned coordinate count differs from the expected one (when one is set)."""
        expected = self.rules.expected_coordinates
        if expected is not None:
            got = self.coordinates.count()
            if got != expected:
                log.warning("cleaned coordinates: %s rows, expected %s", got, expected)

    def check_gates(self) -> DataFrame:
        """The row-count report; fails when any of its gates does (before anything is written)."""
        report = materialize(self.reconcile(), cut_lineage=False)
        bad = report.filter(~F.col("ok")).collect()
        if bad:
            raise BuildGateError(f"row-count gate failed: {[r.asDict() for r in bad]}")
        return report

    def check_staged_count(self) -> None:
        """Fail unless every row of both supplemental files was staged."""
        source, loaded = (
            dict(df.groupBy("source_file").count().collect()) for df in (self.raw_supplemental, self.staged)
        )
        log.info("supplemental rows by file: %s in the source, %s staged", source, loaded)
        if source != loaded:
            raise BuildGateError(f"supplemental rows: {source} in the source, {loaded} staged")

    def check_assessment_count(self) -> None:
        """Fail unless every line that is no easement was loaded."""
        counts, loaded = self.assessment_counts.first(), self.assessment.count()
        log.info("assessment lines: %s total, %s easements dropped, %s kept", *counts)
        if loaded != counts["kept_lines"]:
            raise BuildGateError(f"assessment lines: {counts['kept_lines']} kept, {loaded} loaded")


_BUILDS: dict[tuple, RollBuild] = {}
_BUILDS_LOCK = threading.Lock()


def roll_build(spark: SparkSession, tables_dir: str, rules: RollRules = DEFAULT_RULES) -> RollBuild:
    """The shared :class:`RollBuild` of a session and a folder of raw tables."""
    key = (id(spark), spark.sparkContext.applicationId, tables_dir.rstrip("/"), rules)
    with _BUILDS_LOCK:
        build = _BUILDS.get(key)
        if build is None:
            build = _BUILDS[key] = RollBuild(spark, tables_dir, rules)
        return build


def forget_builds() -> None:
    """Drop every shared build (their cached tables are released)."""
    with _BUILDS_LOCK:
        for build in _BUILDS.values():
            for name in ("judged", "staged", "assessment", "coordinates", "merged", "properties", "owners", "map_dots"):
                df = build.__dict__.pop(name, None)
                if df is not None:
                    df.unpersist()
        _BUILDS.clear()
