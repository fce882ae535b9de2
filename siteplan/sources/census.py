"""Census survey responses and boundary files, parsed on the executors.

Responses land as raw API bodies: a JSON array of string arrays, header first.
Parsing is one ``from_json`` per body; rows are exploded with their position,
and each row becomes a map from header name to text.  Malformed bodies (error
text, a header with no rows, ragged rows) are rejected, not guessed at.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteplan.config import ALL_MEASURES, CENSUS_VARIABLES
from siteplan.functions import geometry as geo

_GEO_FIELDS = ("state", "county", "tract", "block_group")


def parsed_responses(responses: DataFrame) -> DataFrame:
    """Responses with the rows of their body (null unless it is a table of strings) and ``valid``.

    The other functions here take such rows as well as landed ones, so a job that needs
    several of them stores these and reads each body once.  Only rejected rows keep their body.
    """
    if "_arr" in responses.columns:
        return responses
    # Brackets around the body make text after it an error.  The type of the parsed value
    # tells strings from numbers and objects, which would become text otherwise.
    read = responses.withColumn("_value", F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]"))))
    strict = F.schema_of_variant("_value") == "ARRAY<ARRAY<ARRAY<STRING>>>"
    arr = F.when(strict, F.try_variant_get("_value", "$", "array<array<array<string>>>"))
    read = read.withColumn("_arr", F.when(F.size(arr) == 1, F.get(arr, F.lit(0)))).drop("_value")
    return read.withColumn("valid", _valid(F.col("_arr"))).withColumn("body", F.when(~F.col("valid"), F.col("body")))


def _header(arr: Column) -> Column:
    return F.transform(F.get(arr, F.lit(0)), lambda h: F.when(h == "block group", F.lit("block_group")).otherwise(h))


def _valid(arr: Column) -> Column:
    header_len = F.size(F.get(arr, F.lit(0)))
    header = _header(arr)
    return F.coalesce(
        arr.isNotNull()
        & (F.size(arr) >= 2)
        & F.forall(arr, lambda r: r.isNotNull() & (F.size(r) == header_len))
        & F.forall(header, lambda h: h.isNotNull())
        & (F.size(F.array_distinct(header)) == header_len),
        F.lit(False),
    )


def response_status(responses: DataFrame) -> DataFrame:
    """Each response with ``valid``: a header of distinct names plus at least one row, all strings or null and of equal length."""
    return parsed_responses(responses).drop("_arr")


def rejected_responses(responses: DataFrame) -> DataFrame:
    """Responses that are not a header plus at least one well-formed row (for reporting)."""
    return response_status(responses).filter(~F.col("valid")).drop("valid")


def census_response_rows(responses: DataFrame) -> DataFrame:
    """One row per data row of every valid response, with a header -> text map."""
    p = parsed_responses(responses).filter("valid")
    header = _header(F.col("_arr"))
    rows = p.select(
        "response_id", "state_fips", "county_fips", "survey_year", "fetched_at",
        header.alias("_h"),
        F.posexplode(F.slice(F.col("_arr"), 2, F.size(F.col("_arr")) - 1)).alias("_pos", "_row"),
    )
    return rows.select(
        "response_id", "state_fips", "county_fips", "survey_year", "fetched_at",
        (F.col("_pos") + 1).cast("int").alias("row_index"),
        F.map_from_arrays(F.col("_h"), F.col("_row")).alias("fields"),
    )


def measure_value(text: Column) -> Column:
    """Base-10 integer text to bigint; negative, blank, non-integer or too large gives null."""
    return F.when(text.rlike(r"^[0-9]+$"), text.try_cast("bigint"))


def standardize_measures(fields: Column) -> list[Column]:
    """The 45 readable measures from a header -> text map, in output order."""
    by_name = {name: code for code, name in CENSUS_VARIABLES}
    return [measure_value(fields[by_name[m]]).alias(m) for m in ALL_MEASURES]


def census_variable_standardize(rows: DataFrame) -> DataFrame:
    return rows.select("response_id", "row_index", *standardize_measures(F.col("fields")))


def latest_valid_responses(responses: DataFrame, year: int) -> DataFrame:
    """Per (state, county), the valid response of ``year`` fetched last (ties: larger id)."""
    status = parsed_responses(responses).filter(F.col("valid") & (F.col("survey_year") == year))
    best = status.groupBy("state_fips", "county_fips").agg(
        F.max(F.struct("fetched_at", "response_id")).alias("_b")
    )
    return status.join(
        best.select(F.col("_b.response_id").alias("response_id")), "response_id", "left_semi"
    )


def census_demographics(
    responses: DataFrame,
    year: int,
    run_id: str,
    run_at: dt.datetime,
) -> DataFrame:
    """Standardized block-group demographics for one survey year, with lineage."""
    kept = latest_valid_responses(responses, year)
    rows = census_response_rows(kept)
    f = F.col("fields")
    return rows.select(
        f["NAME"].alias("name"),
        *[f[k].alias(k) for k in _GEO_FIELDS],
        F.concat(*[f[k] for k in _GEO_FIELDS]).alias("geoid"),
        *standardize_measures(f),
        F.lit(year).cast("int").alias("acs_year"),
        F.lit("block_group").alias("geography_level"),
        F.lit(run_id).alias("ingestion_id"),
        F.lit(run_at).cast("timestamp").alias("ingestion_timestamp"),
    )


def stamp_lineage(df: DataFrame, run_id: str, run_at: dt.datetime, **labels) -> DataFrame:
    """Add one run id, one timestamp and constant labels to every row."""
    cols = {"ingestion_id": F.lit(run_id), "ingestion_timestamp": F.lit(run_at).cast("timestamp")}
    cols.update({k: F.lit(v) for k, v in labels.items()})
    return df.withColumns(cols)


def ingest_boundaries(df: DataFrame, level: str, run_id: str, run_at: dt.datetime) -> DataFrame:
    """Landed boundary rows with parsed geometry, SRID 4326 and lineage; attributes unchanged."""
    attrs = [c for c in df.columns if c not in ("geometry_wkt", "ingested_at")]
    out = df.select(*attrs, geo.wkt_to_geometry(F.col("geometry_wkt")).alias("geometry"), "geometry_wkt")
    out = out.withColumn("srid", F.lit(4326).cast("int")).withColumn("geography_level", F.lit(level))
    return stamp_lineage(out, run_id, run_at)


def zone_demographics_join(zones_latest: DataFrame, demographics: DataFrame) -> DataFrame:
    """Boundaries joined to demographics on geoid = state || county || tract || block group."""
    keep = ["geoid", "name", "state_fips", "county_fips", "tract", "block_group_id", "area_land", "area_water", "geometry_wkt"]
    d = demographics.select(F.col("geoid").alias("_dgeoid"), *ALL_MEASURES)
    return zones_latest.select(*keep).join(d, F.col("geoid") == F.col("_dgeoid"), "inner").drop("_dgeoid")
