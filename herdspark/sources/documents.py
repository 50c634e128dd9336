"""Nested JSON trend documents: one per farm, in the layouts the dashboards read.

Farm documents hold a KPI struct and period-to-value maps; robot documents
hold KPI rows for each robot and the farm total plus per-robot daily series
as parallel arrays. Both are written one document per farm, in a folder per
farm (``farm_id=<id>``), so the farm is known from the path.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from herdspark.functions.nested import nan_to_null
from herdspark.session import use_checkpoint_dir

LOG = logging.getLogger(__name__)
_D = T.DoubleType()

# Field names of the farm trend document, as the dashboards read them:
# the KPI struct and the six period maps.
FARM_KPI_FIELDS = {
    "produccion_media": "avg_yield",
    "ordenos_dia": "milkings_per_day",
    "rechazos_dia": "refusals_per_day",
    "incompletos_dia": "incompletes_per_day",
    "duracion_media_seg": "duration_s",
}
ANNUAL_MAPS = {
    "produccion_anual": "avg_yield",
    "ordenos_anual": "milkings_per_day",
    "rechazos_anual": "refusals_per_day",
    "incompletos_anual": "incompletes_per_day",
    "duracion_anual": "duration_s",
}
PERIOD_MAPS = ["produccion_mensual", *ANNUAL_MAPS]

FARM_DOCUMENT = T.StructType([
    T.StructField("granja", T.StringType()),
    T.StructField("kpis", T.StructType([T.StructField(k, _D) for k in FARM_KPI_FIELDS])),
    *[T.StructField(m, T.MapType(T.StringType(), _D)) for m in PERIOD_MAPS],
])

# Field names of one robot KPI entry in the robot document, with the
# matching robot KPI and state-time columns.
ROBOT_KPI_FIELDS = {
    "LitrosDia": "litres_per_day",
    "OrdDia": "milkings_per_day",
    "OrdVacaDia": "milkings_per_cow_day",
    "LitrosPorOrd": "litres_per_milking",
    "TiempoConexion": "attach_s",
    "TiempoOrdenio": "milking_s",
    "FlujoCosecha": "flow",
    "KickoffsDia": "kickoff_pct",
    "IncompletosDia": "incomplete_pct",
    "VisitasPorHora": "visits_per_hour",
    "RechazosDia": "refusals_per_day",
    "TiempoBoxSeg": "box_s",
    "TiempoLibreSeg": "idle_s",
    "TiempoLavadoSeg": "wash_s",
    "TiempoAveriaSeg": "fault_s",
}
ROBOT_ENTRY = T.StructType([
    T.StructField("tipo", T.StringType()),
    T.StructField("MilkingDevice", _D),
    T.StructField("NombreRobot", T.StringType()),
    T.StructField("FechaInicio", T.DateType()),
    T.StructField("FechaFin", T.DateType()),
    *[T.StructField(k, _D) for k in ROBOT_KPI_FIELDS],
])
ROBOT_DOCUMENT = T.StructType([
    T.StructField("robots", T.ArrayType(ROBOT_ENTRY)),
    T.StructField("evolucion", T.MapType(T.StringType(), T.StructType([
        T.StructField("fechas", T.ArrayType(T.DateType())),
        T.StructField("litros", T.ArrayType(_D))]))),
])
# The key of the farm-total series in ``evolucion``.
TOTAL_SERIES_KEY = "0"
# What the dashboards call the entry of the whole farm, which has no robot.
TOTAL_NAME = "Total"


def _with_farm(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField("farm_id", T.StringType())])


def _write_documents(docs: DataFrame, path: str) -> None:
    """One JSON line per farm under ``path/farm_id=<id>/``, NULLs written as null."""
    # One document (row) per farm: a hash repartition puts each in one file.
    (nan_to_null(docs).repartition("farm_id").write.mode("overwrite")
     .option("ignoreNullFields", "false").option("encoding", "UTF-8")
     .partitionBy("farm_id").json(path))


def farm_documents(farms: DataFrame, means: DataFrame) -> DataFrame:
    """One farm trend document per farm with daily rows, numbers half-up to 2 places.

    ``means`` comes from :func:`herdspark.operators.production.period_means`.
    """
    def map_of(level: str, source: str, name: str):
        entry = F.struct("period", F.round(F.col(source), 2).alias("value"))
        return F.map_from_entries(F.collect_list(
            F.when((F.col("level") == level) & F.col("period").isNotNull(), entry))).alias(name)

    kpis = F.struct(*[F.round(F.col(src), 2).alias(dst) for dst, src in FARM_KPI_FIELDS.items()])
    doc = means.groupBy("farm_id").agg(
        F.max(F.when(F.col("level") == "all", kpis)).alias("kpis"),
        map_of("month", "avg_yield", "produccion_mensual"),
        *[map_of("year", source, name) for name, source in ANNUAL_MAPS.items()])
    doc = doc.join(farms.select("farm_id", F.col("name").alias("granja")), "farm_id", "left")
    return nan_to_null(doc.select("farm_id", *[f.name for f in FARM_DOCUMENT.fields]))


def write_farm_snapshots(farms: DataFrame, means: DataFrame, path: str) -> None:
    """Write the farm trend documents to ``path`` (a folder per run)."""
    _write_documents(farm_documents(farms, means), path)


@dataclass
class DocumentRead:
    """Rows parsed from documents, and how many documents were rejected."""

    rows: DataFrame
    rejected: int


def _parsed(spark: SparkSession, schema: T.StructType, path: str) -> DocumentRead:
    """Documents parsed in full; malformed ones are left out, counted and reported in the log.

    Column pruning would let a projection skip the very field that makes a
    document malformed, so the parsed documents (one small row per farm)
    are materialised with ``checkpoint()`` before anyone projects them.
    """
    use_checkpoint_dir(spark)
    rows = spark.read.schema(_with_farm(schema)).option("mode", "DROPMALFORMED").json(path).checkpoint()
    rejected = spark.read.text(path).where(F.trim("value") != "").count() - rows.count()
    (LOG.warning if rejected else LOG.info)("%d documents rejected in %s", rejected, path)
    return DocumentRead(rows, rejected)


def read_farm_snapshots(spark: SparkSession, path: str) -> DocumentRead:
    """Farm trend documents with the declared schema; farm from the folder name.

    A document whose field has the wrong shape (a number for a map or a
    struct) is rejected whole rather than read with NULLs.
    """
    read = _parsed(spark, FARM_DOCUMENT, path)
    return DocumentRead(read.rows.select("farm_id", *[f.name for f in FARM_DOCUMENT.fields]), read.rejected)


def robot_documents(kpis: DataFrame, state_times: DataFrame, daily: DataFrame) -> DataFrame:
    """One robot document per farm: KPI entries (total and robots) and daily series.

    Values are half-up to 2 places; device ids are written as numbers and
    as text map keys, with ``0`` keying the farm total's series; the total's
    entry has no device and is named ``Total``.
    """
    states = state_times.withColumnRenamed("farm_id", "_sf").withColumnRenamed("device_id", "_sd")
    cond = (kpis["farm_id"] == states["_sf"]) & kpis["device_id"].eqNullSafe(states["_sd"])
    rows = kpis.join(states, cond, "left")
    entry = F.struct(
        F.lit("kpi").alias("tipo"), F.col("device_id").cast("double").alias("MilkingDevice"),
        F.when(F.col("device_id").isNull(), F.lit(TOTAL_NAME)).otherwise(F.col("robot_name")).alias("NombreRobot"), F.col("period_start").alias("FechaInicio"),
        F.col("period_end").alias("FechaFin"),
        *[F.round(F.col(src), 2).alias(dst) for dst, src in ROBOT_KPI_FIELDS.items()])
    robots = rows.groupBy("farm_id").agg(F.array_sort(F.collect_list(
        F.struct(F.coalesce(F.col("device_id"), F.lit(-1)).alias("_o"), entry.alias("e")))).alias("_r"))
    robots = robots.select("farm_id", F.transform("_r", lambda x: x["e"]).alias("robots"))
    series = daily.groupBy("farm_id", "device_id").agg(F.array_sort(F.collect_list(
        F.struct(F.col("day").alias("d"), F.round("litres", 2).alias("l")))).alias("_s"))
    series = series.select(
        "farm_id", F.coalesce(F.col("device_id").cast("string"), F.lit(TOTAL_SERIES_KEY)).alias("k"),
        F.struct(F.transform("_s", lambda x: x["d"]).alias("fechas"),
                 F.transform("_s", lambda x: x["l"]).alias("litros")).alias("v"))
    evolution = series.groupBy("farm_id").agg(
        F.map_from_entries(F.collect_list(F.struct("k", "v"))).alias("evolucion"))
    return robots.join(evolution, "farm_id", "full_outer").select("farm_id", "robots", "evolucion")


def write_robot_snapshots(kpis: DataFrame, state_times: DataFrame, daily: DataFrame,
                          path: str) -> None:
    """Write the robot documents to ``path`` (a folder per run)."""
    _write_documents(robot_documents(kpis, state_times, daily), path)


def read_robot_snapshots(spark: SparkSession, path: str) -> DocumentRead:
    """Robot documents with the declared schema; farm from the folder name.

    Device ids are read as doubles (they are written as numbers such as
    7.0, which an integer field would turn into NULL) and cast later.
    """
    read = _parsed(spark, ROBOT_DOCUMENT, path)
    return DocumentRead(read.rows.select("farm_id", "robots", "evolucion"), read.rejected)


def robot_snapshot_kpis(documents: DataFrame) -> DataFrame:
    """One row per KPI entry with the robot KPI and state-time column names."""
    e = documents.select("farm_id", F.explode("robots").alias("e")).select("farm_id", "e.*")
    return e.select(
        "farm_id", F.col("MilkingDevice").cast("long").alias("device_id"),
        F.col("NombreRobot").alias("robot_name"), F.col("FechaInicio").alias("period_start"),
        F.col("FechaFin").alias("period_end"),
        *[F.col(src).alias(dst) for src, dst in ROBOT_KPI_FIELDS.items()])


def robot_snapshot_series(documents: DataFrame) -> DataFrame:
    """One row per array position of each series; key ``0`` is the farm total."""
    entries = documents.select("farm_id", F.explode("evolucion").alias("k", "v"))
    positions = entries.select(
        "farm_id", "k", F.posexplode(F.col("v.fechas")).alias("i", "day"), F.col("v.litros").alias("l"))
    return positions.select(
        "farm_id",
        F.when(F.col("k") != F.lit(TOTAL_SERIES_KEY), F.col("k").cast("long")).alias("device_id"),
        "day", F.get(F.col("l"), F.col("i")).alias("litres"))
