"""Entry points: every job of the library as a function of (spark, tables_dir).

``tables_dir`` is a folder of landed Parquet tables: the raw rolls
(``roll_tc1``, ``roll_tc2``, ``avroll_lines``, ``coord_pages``) and the
request tables (``search_terms``, ``parcel_lookups``, ``owner_lookups``,
``map_boxes``, ``map_probes``, ``request_log``). Jobs over the published
tables share one build per session and folder (:func:`roll_build`).
Jobs that write put their output in a fresh folder under the session's
shared storage (:func:`lotline.session.shared_location`).
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from lotline.config import DEFAULT_RULES
from lotline.functions.parcels import bbl_label, bbl_parts
from lotline.functions.text import display_address, owner_key
from lotline.operators import answers, areas, assessment, audits, buildings, detail, documents, geocode, labels, owners, quality
from lotline.operators import manifest, quarantine, rankings, sampling, search, spatial, spellings, staging, throttle
from lotline.plans import publish
from lotline.plans.build import BUILD_COLUMNS, RollBuild, log, roll_build
from lotline.session import lasting_location, materialize, shared_location
from lotline.sources.raw import SUPPLEMENTAL_COLUMNS, RollSources, table_path


def _b(spark: SparkSession, tables_dir: str) -> RollBuild:
    return roll_build(spark, tables_dir)


# --- staging ---------------------------------------------------------------
def stage_supplemental(spark, tables_dir):
    """Both supplemental files typed, keyed and normalised, with the provisional flag."""
    b = _b(spark, tables_dir)
    b.check_staged_count()
    return b.staged.select(*staging.PROPERTY_COLUMNS)


def assign_unit_keys(spark, tables_dir):
    """Every supplemental row with its unique parcel key and its raw columns."""
    keyed = staging.assign_unit_keys(_b(spark, tables_dir).raw_supplemental)
    return keyed.select("parid", "source_file", "raw_parid", *[c for c in SUPPLEMENTAL_COLUMNS if c != "parid"])


def normalize_owners(spark, tables_dir):
    """Each distinct raw owner spelling and its normalised owner key."""
    raw = _b(spark, tables_dir).raw_supplemental.select("owner").distinct()
    return raw.select("owner", owner_key("owner").alias("owner_norm"))


def build_addresses(spark, tables_dir):
    """The display address of every supplemental row."""
    keyed = staging.assign_unit_keys(_b(spark, tables_dir).raw_supplemental)
    return keyed.select("parid", display_address("housenum_lo", "street_name", "aptno").alias("address"))


def flag_provisional(spark, tables_dir):
    """The three-arm provisional flag of every supplemental row, before co-op demotion."""
    return staging.provisional_flags(_b(spark, tables_dir).raw_supplemental).select("parid", "eligible_provisional").withColumnRenamed(
        "eligible_provisional", "eligible"
    )


def demote_coop_parents(spark, tables_dir):
    """Co-op parents and the flag after clearing it on them."""
    return staging.provisional_flags(_b(spark, tables_dir).raw_supplemental).select("parid", "is_coop_parent", "eligible")


def load_profile(spark, tables_dir):
    return quality.load_profile(_b(spark, tables_dir).staged)


def reconcile_counts(spark, tables_dir):
    """Rows of every source against rows loaded; fails when more are lost than allowed."""
    return _b(spark, tables_dir).check_gates()


def check_constraints(spark, tables_dir):
    """Duplicate keys and required nulls of the staged rows, computed without failing."""
    b = _b(spark, tables_dir)
    staged = staging.stage_supplemental(b.raw_supplemental, b.rules, strict=False)
    kept = assessment.ingest_assessment(b.sources.assessment_lines, strict=False)
    return quality.check_constraints(staged, kept)


def quarantine_rows(spark, tables_dir):
    """Write every raw row that would stop the load to a quarantine table, and count them by parcel id and problem."""
    b = _b(spark, tables_dir)
    judged = quarantine.judge_rows(b.landed_supplemental, b.sources.assessment_lines)
    location = shared_location(spark, "quarantine")
    judged.filter(F.size("problems") > 0).write.parquet(location)
    return quarantine.problem_report(spark.read.parquet(location))


def sample_roll(spark, tables_dir):
    return sampling.sample_roll(_b(spark, tables_dir).raw_supplemental)


# --- assessment merge --------------------------------------------------------
def ingest_assessment(spark, tables_dir):
    """Typed assessment parcels without easements; fails when a kept line was not loaded."""
    b = _b(spark, tables_dir)
    b.check_assessment_count()
    return b.assessment.select(*assessment.ASSESSMENT_COLUMNS)


def attach_assessments(spark, tables_dir):
    b = _b(spark, tables_dir)
    return assessment.attach_assessments(b.staged, b.assessment).select("parid", "assessed_av", "exempt_av")


def new_parcels(spark, tables_dir):
    b = _b(spark, tables_dir)
    return assessment.new_parcels(b.staged, b.assessment)


def merge_assessment(spark, tables_dir):
    """Merged rows; the easement, overlap, exemption and merge reports are logged."""
    b = _b(spark, tables_dir)
    b.log_merge_reports()
    return b.merged.select(*staging.PROPERTY_COLUMNS)


def explain_eligibility(spark, tables_dir):
    """The surcharge criteria every supplemental parcel met, and what cleared or kept its flag."""
    return assessment.explain_eligibility(_b(spark, tables_dir).merged)


def flag_fully_exempt(spark, tables_dir):
    return _b(spark, tables_dir).merged.select("parid", assessment.fully_exempt().alias("fully_exempt"))


def revalued_flags(spark, tables_dir):
    """Parcels that would enter or leave the surcharge under another valuation of the assessment roll."""
    b = _b(spark, tables_dir)
    return audits.revalued_flags(b.merged, b.assessment_lines)


def audit_field_map(spark, tables_dir):
    """How often each assessment field carries each supplemental column; warns where another field fits better than the loaded one."""
    b = _b(spark, tables_dir)
    audit = materialize(audits.audit_field_map(b.landed_supplemental, b.sources.assessment_lines))
    for row in audits.better_fields(audit).collect():
        log.warning("field %s carries %s more often than the loaded field: %s", row["field_no"], row["column_name"], row.asDict())
    return audit


def incentive_developments(spark, tables_dir):
    return assessment.incentive_developments(_b(spark, tables_dir).merged)


def finalize_eligibility(spark, tables_dir):
    return _b(spark, tables_dir).merged.select("parid", "eligible")


def exemption_coverage(spark, tables_dir):
    return quality.exemption_coverage(_b(spark, tables_dir).merged)


def overlap_report(spark, tables_dir):
    b = _b(spark, tables_dir)
    return quality.overlap_report(b.staged, b.assessment)


def merge_summary(spark, tables_dir):
    return quality.merge_summary(_b(spark, tables_dir).merged)


def valid_zips(spark, tables_dir):
    return areas.valid_zips(_b(spark, tables_dir).merged)


def bbl_parts_job(spark, tables_dir):
    """Borough, block, lot and dashed label of every merged parcel's BBL."""
    merged = _b(spark, tables_dir).merged
    boro, block, lot = bbl_parts("bbl")
    return merged.select(
        "parid", boro.alias("boro"), block.alias("block"), lot.alias("lot"), bbl_label(boro, block, lot).alias("bbl_label")
    )


# --- coordinates and geocoding --------------------------------------------------
def ingest_coordinates(spark, tables_dir):
    b = _b(spark, tables_dir)
    b.warn_on_coordinate_count()
    return b.coordinates


def block_centroids(spark, tables_dir):
    blocks = geocode.block_centroids(_b(spark, tables_dir).coordinates)
    return blocks.select("boro", "block", "latitude", "longitude", "billing_bbl", "points")


def geocode_roll(spark, tables_dir):
    b = _b(spark, tables_dir)
    b.warn_on_coverage()
    return b.properties.select("parid", "latitude", "longitude", "geocode_pass")


def geocode_progress(spark, tables_dir):
    return quality.geocode_progress(_b(spark, tables_dir).properties)


def geocode_coverage(spark, tables_dir):
    """Share of parcels with a point by borough and overall; warns when the total is under target."""
    b = _b(spark, tables_dir)
    b.warn_on_coverage()
    return quality.geocode_coverage(b.properties)


def ungeocoded_classes(spark, tables_dir):
    return quality.ungeocoded_classes(_b(spark, tables_dir).properties)


# --- the build and its tables ----------------------------------------------------
def build_roll(spark, tables_dir):
    """The whole build: gates, publish the three tables, return properties read back."""
    b = _b(spark, tables_dir)
    b.check_gates()
    b.warn_on_coverage()
    location = shared_location(spark, "build")
    publish.write_snapshot({"properties": b.properties, "owners": b.owners, "map_dots": b.map_dots}, location)
    back = publish.read_snapshot(spark, location, "properties")
    return back.select(*[F.col(f.name).cast(f.dataType) for f in b.properties.schema.fields]).select(*BUILD_COLUMNS)


def publish_snapshot(spark, tables_dir):
    b = _b(spark, tables_dir)
    b.check_gates()
    location = shared_location(spark, "snapshot")
    return publish.write_snapshot({"properties": b.properties, "owners": b.owners, "map_dots": b.map_dots}, location)


def refresh_snapshot(spark, tables_dir):
    """Publish into a fresh location, then refresh again: the second run finds no change."""
    b = _b(spark, tables_dir)
    tables = {"properties": b.properties, "owners": b.owners, "map_dots": b.map_dots}
    location = shared_location(spark, "refresh")
    first = publish.refresh_snapshot(tables, location, "v1").withColumn("run", F.lit(1))
    second = publish.refresh_snapshot(tables, location, "v2").withColumn("run", F.lit(2))
    return first.unionByName(second)


def _publish_one(spark, df, name):
    location = shared_location(spark, name)
    publish.write_table(df, location, name)
    back = spark.read.parquet(location)
    return back.select(*[F.col(f.name).cast(f.dataType) for f in df.schema.fields])


def build_owners(spark, tables_dir):
    """The owners table, written and returned as read back."""
    return _publish_one(spark, _b(spark, tables_dir).owners, "owners")


def build_map_dots(spark, tables_dir):
    """The map_dots table, written partitioned by tier and returned as read back."""
    return _publish_one(spark, _b(spark, tables_dir).map_dots.select(*buildings.DOT_COLUMNS), "map_dots")


def mark_coop_parents(spark, tables_dir):
    marked = buildings.mark_coop_parents(_b(spark, tables_dir).properties)
    return marked.select("parid", "is_coop_parent", "is_parent_of_flagged")


def building_keys(spark, tables_dir):
    marked = buildings.mark_coop_parents(_b(spark, tables_dir).properties)
    return marked.select("parid", buildings.building_key().alias("gid"))


def modal_condo_point(spark, tables_dir):
    return buildings.modal_condo_point(_b(spark, tables_dir).properties)


def snap_to_condo(spark, tables_dir):
    return buildings.snap_to_condo(_b(spark, tables_dir).properties).select("parid", "longitude", "latitude")


def point_stacks(spark, tables_dir):
    return buildings.point_stacks(_b(spark, tables_dir).map_dots)


def dot_summary(spark, tables_dir):
    return buildings.dot_summary(_b(spark, tables_dir).map_dots)


def build_summary(spark, tables_dir):
    b = _b(spark, tables_dir)
    return quality.build_summary(b.properties, b.owners)


# --- statistics, areas and leaderboards --------------------------------------------
def roll_stats(spark, tables_dir):
    return rankings.roll_stats(_b(spark, tables_dir).properties)


def headline_stats(spark, tables_dir):
    return rankings.headline_stats(_b(spark, tables_dir).properties)


def area_stats(spark, tables_dir):
    return areas.area_stats(_b(spark, tables_dir).properties)


def zip_slices(spark, tables_dir):
    return areas.zip_slices(_b(spark, tables_dir).properties)


def zip_directory(spark, tables_dir):
    return areas.zip_directory(areas.zip_slices(_b(spark, tables_dir).properties))


def area_top_owners(spark, tables_dir):
    b = _b(spark, tables_dir)
    return areas.area_top_owners(b.properties, b.owners)


def area_top_properties(spark, tables_dir):
    b = _b(spark, tables_dir)
    return areas.area_top_properties(b.properties, b.owners)


def area_report(spark, tables_dir):
    b = _b(spark, tables_dir)
    return areas.area_report(b.properties, b.owners)


def top_properties(spark, tables_dir):
    b = _b(spark, tables_dir)
    return rankings.top_properties(b.properties, b.owners)


def top_eligible(spark, tables_dir):
    b = _b(spark, tables_dir)
    return rankings.top_eligible(b.properties, b.owners)


def top_roll_ids(spark, tables_dir):
    return rankings.top_roll_ids(_b(spark, tables_dir).properties)


def top_owners_by_roll(spark, tables_dir):
    return owners.top_owners_by_roll(_b(spark, tables_dir).owners)


def top_owners_by_value(spark, tables_dir):
    return owners.top_owners_by_value(_b(spark, tables_dir).owners)


def top_owners_by_holdings(spark, tables_dir):
    return owners.top_owners_by_holdings(_b(spark, tables_dir).owners)


def owner_profiles(spark, tables_dir):
    return owners.owner_profiles(_b(spark, tables_dir).owners)


def owner_stats(spark, tables_dir):
    return owners.owner_stats(_b(spark, tables_dir).owners)


def leaderboards(spark, tables_dir):
    b = _b(spark, tables_dir)
    return rankings.leaderboards(b.properties, b.owners)


def site_stats(spark, tables_dir):
    b = _b(spark, tables_dir)
    return rankings.site_stats(b.properties, b.owners)


def with_owner(spark, tables_dir):
    b = _b(spark, tables_dir)
    return owners.with_owner(b.properties, b.owners).select("parid", "owner_display", "property_count")


def other_holdings(spark, tables_dir):
    b = _b(spark, tables_dir)
    return owners.other_holdings(b.properties, b.owners)


def entity_manifest(spark, tables_dir):
    """Notable entities with priority and page path: home, leaderboards, boroughs, ZIPs, parcels, owners."""
    b = _b(spark, tables_dir)
    return manifest.entity_manifest(
        spark,
        areas.zip_directory(areas.zip_slices(b.properties)),
        rankings.top_roll_ids(b.properties),
        owners.top_owners_by_holdings(b.owners, DEFAULT_RULES.manifest_owners),
    )


# --- requests: lookups, search, detail ----------------------------------------------------
def _requests(spark, tables_dir, name):
    return _b(spark, tables_dir).sources.table(name)


def link_owner_spellings(spark, tables_dir):
    """Owners that are probably one holder under different spellings, with their joint holdings."""
    return spellings.link_owner_spellings(_b(spark, tables_dir).owners)


def lookup_owners(spark, tables_dir):
    return owners.lookup_owners(_requests(spark, tables_dir, "owner_lookups"), _b(spark, tables_dir).owners)


def owner_portfolios(spark, tables_dir):
    b = _b(spark, tables_dir)
    return owners.owner_portfolios(_requests(spark, tables_dir, "owner_lookups"), b.properties, b.owners)


def lookup_parcels(spark, tables_dir):
    return detail.lookup_parcels(_requests(spark, tables_dir, "parcel_lookups"), _b(spark, tables_dir).properties)


def search_parcels(spark, tables_dir):
    b = _b(spark, tables_dir)
    return search.search_parcels(_requests(spark, tables_dir, "search_terms"), b.properties, b.owners)


def search_total(spark, tables_dir):
    return search.search_total(_requests(spark, tables_dir, "search_terms"), _b(spark, tables_dir).properties)


def building_siblings(spark, tables_dir):
    return detail.building_siblings(_requests(spark, tables_dir, "parcel_lookups"), _b(spark, tables_dir).properties)


def building_summary(spark, tables_dir):
    return detail.building_summary(_requests(spark, tables_dir, "parcel_lookups"), _b(spark, tables_dir).properties)


def building_units(spark, tables_dir):
    return detail.building_units(_requests(spark, tables_dir, "parcel_lookups"), _b(spark, tables_dir).properties)


def _units_with_view(spark, tables_dir):
    props = _b(spark, tables_dir).properties
    views = detail.view_requests(_requests(spark, tables_dir, "parcel_lookups")).join(props.select("parid"), "parid")
    units = detail.building_units_of(views, props)
    return views.select("request_id", F.col("parid").alias("view")).join(units, "view")


def pinned_units(spark, tables_dir):
    return detail.pinned_units(_units_with_view(spark, tables_dir))


def multi_address_buildings(spark, tables_dir):
    return detail.multi_address_buildings(_units_with_view(spark, tables_dir))


def unit_labels(spark, tables_dir):
    return detail.unit_labels(_units_with_view(spark, tables_dir))


def property_detail(spark, tables_dir):
    b = _b(spark, tables_dir)
    return documents.property_detail(_requests(spark, tables_dir, "parcel_lookups"), b.properties, b.owners)


# --- map -----------------------------------------------------------------------------
def in_bbox(spark, tables_dir):
    return spatial.in_bbox(_requests(spark, tables_dir, "map_boxes"), _b(spark, tables_dir).map_dots)


def overview_sample(spark, tables_dir):
    return spatial.overview_sample(_b(spark, tables_dir).map_dots)


def viewport_sample(spark, tables_dir):
    return spatial.viewport_sample(_requests(spark, tables_dir, "map_boxes"), _b(spark, tables_dir).map_dots)


def nearby_buildings(spark, tables_dir):
    return spatial.nearby_buildings(_requests(spark, tables_dir, "map_probes"), _b(spark, tables_dir).map_dots)


def map_tiles(spark, tables_dir):
    """The tiles of the whole map on all zoom levels, written by zoom and returned as read back."""
    tiles = spatial.map_tiles(_b(spark, tables_dir).map_dots)
    location = shared_location(spark, "tiles")
    tiles.sortWithinPartitions("zoom", "x", "y").write.partitionBy("zoom").parquet(location)
    return spark.read.schema(tiles.schema).parquet(location).select(tiles.columns)


def export_points(spark, tables_dir):
    """Every dot's point tuple, written as gzip JSON lines and returned as read back."""
    points = spatial.export_points(_b(spark, tables_dir).map_dots)
    return publish.write_json_lines(points, shared_location(spark, "points"), compression="gzip")


def export_geojson(spark, tables_dir):
    """One GeoJSON feature per dot, written as text lines and returned as read back."""
    features = spatial.export_geojson(spatial.export_points(_b(spark, tables_dir).map_dots))
    lines = publish.write_text_lines(features, "feature", shared_location(spark, "geojson"))
    return lines.select(F.get_json_object("feature", "$.properties.p").alias("parid"), "feature")


def export_documents(spark, tables_dir):
    """The responses of all parcels, owners and areas and the site statistics, one JSON line per key, returned as read back."""
    b = _b(spark, tables_dir)
    reports, site = areas.area_report(b.properties, b.owners), rankings.site_stats(b.properties, b.owners)
    docs = documents.export_documents(b.properties, b.owners, reports, site)
    return publish.write_json_lines(docs, shared_location(spark, "documents"))


# --- labels ------------------------------------------------------------------------
def tier_labels(spark, tables_dir):
    return labels.tier_labels(_b(spark, tables_dir).properties)


def address_labels(spark, tables_dir):
    return labels.address_labels(_b(spark, tables_dir).properties)


def tax_class_labels(spark, tables_dir):
    return labels.tax_class_labels(_b(spark, tables_dir).properties)


def record_scope(spark, tables_dir):
    return labels.record_scope(_b(spark, tables_dir).properties)


def label_properties(spark, tables_dir):
    return labels.label_properties(_b(spark, tables_dir).properties)


def owner_labels(spark, tables_dir):
    b = _b(spark, tables_dir)
    return labels.owner_labels(b.properties, b.owners)


def dot_labels(spark, tables_dir):
    b = _b(spark, tables_dir)
    return labels.dot_labels(b.map_dots, b.properties)


def format_report(spark, tables_dir):
    b = _b(spark, tables_dir)
    return labels.format_report(b.properties, b.owners, areas.area_stats(b.properties))


# --- request log -------------------------------------------------------------------
def client_keys(spark, tables_dir):
    return throttle.client_keys(_requests(spark, tables_dir, "request_log"))


def throttle_requests(spark, tables_dir):
    return throttle.throttle_requests(_requests(spark, tables_dir, "request_log"))


def answer_requests(spark, tables_dir):
    """Route, status and result size of every request of the log, answered from a published snapshot.

    The roll is built and published only where no snapshot of the same raw files and rules exists yet.
    """
    sources = RollSources(spark, tables_dir)
    registry = lasting_location(spark, "snapshots")
    raw = [table_path(tables_dir, name) for name in ("roll_tc1", "roll_tc2", "avroll_lines", "coord_pages")]

    def tables():
        b = _b(spark, tables_dir)
        b.check_gates()
        return {"properties": b.properties, "owners": b.owners, "map_dots": b.map_dots}

    location = publish.published_snapshot(spark, registry, publish.input_fingerprint(spark, raw, repr(DEFAULT_RULES)), tables)
    return answers.answer_requests(
        sources.table("request_log"), *[publish.read_snapshot(spark, location, name) for name in ("properties", "owners", "map_dots")]
    )


def throttle_stream(spark, tables_dir):
    """The limiter run as a stream over the request log, returned from its sink."""
    from lotline.streaming.throttle import run_throttle_stream

    # As a pattern, the path may name a folder of files or a single file; a stream takes only folders otherwise.
    return run_throttle_stream(spark, table_path(tables_dir, "{request_log}"), shared_location(spark, "throttle"))

