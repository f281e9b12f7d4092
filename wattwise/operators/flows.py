"""Cross-border flow documents: requests, triage, points and hourly roll-up.

A *request* is one (area, UTC day, neighbour, direction).  Direction is
``<area>_to_<neighbour>`` for exports and ``<neighbour>_to_<area>`` for
imports.  Landed responses are rows of ``flow_responses``; a request may
have none, one, exact resends (same ``response_id``) or later fetches with
other content.  The response that counts is the one with the latest
``received_at``, then the highest ``response_id``.

Documents are XML.  A ``Publication_MarketDocument`` holds ``Period``
elements (at any depth, with or without a namespace prefix), each with a
``timeInterval/start``, a ``resolution`` and ``Point`` children carrying
``position`` and ``quantity``.  An ``Acknowledgement_MarketDocument`` means
the source has no data, usually with a ``Reason/text``.

Everything runs inside the JVM: the well-formedness test and the Period
parse use Spark's XML reader, the Period split a regular expression.  Each
document is parsed once, right after the latest response per request is
chosen, so superseded resends are never parsed.

Quantities are summed as published.  Sources publish MW per step; the sums
are reported as MWh without weighting by step length, so quarter-hour series
count four values per hour.  A request without a usable response contributes
nothing, so its side of an hour is 0.0.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

REQUEST_KEY = ["area_code", "day", "neighbor", "direction"]
DOCUMENT_TYPE = "A11"

STATUS_OK = "ok"
STATUS_NO_DATA = "no_data"
STATUS_MALFORMED = "malformed"
STATUS_MISSING = "missing"
STATUSES = (STATUS_OK, STATUS_NO_DATA, STATUS_MALFORMED, STATUS_MISSING)

# Root element name that marks a "no data" answer.
ACKNOWLEDGEMENT_ROOT = "Acknowledgement_MarketDocument"
UNKNOWN_REASON = "unknown"

# One Period element with an optional namespace prefix, across lines.
PERIOD_PATTERN = r"(?s)<(?:[\w.-]+:)?Period[\s>].*?</(?:[\w.-]+:)?Period\s*>"
# What may stand before the root element and cannot stand inside another one.
PROLOG_PATTERN = r"(?s)^\s*(?:<\?xml\s.*?\?>)?\s*(?:<!DOCTYPE[^>\[]*(?:\[.*?\]\s*)?>)?"
PLAIN_CDATA_PATTERN = r"<!\[CDATA\[([^<&\]]*)\]\]>"
UNREAD_PATTERN = r"(?s)<!--.*?-->|<!\[CDATA\[.*?\]\]>|<\?.*?\?>"
ROOT_NAME_PATTERN = r"^\s*<([^\s/<>!?]+)"
PREFIX_PATTERN = r"^[\w.-]+:"
# A Point as it is mostly written: plain texts and nothing else.  Its end takes in the blanks before the next one.
# {0} is the namespace prefix: a group for it, with back references, would double the time.
POINT_PATTERN = (
    r"<{0}Point>\s*+(?:<{0}position>([\w.+-]*+)</{0}position>\s*+)?"
    r"(?:<{0}quantity>([\w.+-]*+)</{0}quantity>\s*+)?</{0}Point>\s*+"
)
POINT_LIST = "PointList"
# A first element that may be closed in its own tag.
EMPTY_ROOT_PATTERN = r"^\s*+<[^<]*/>"
ONE_ROOT_XPATH = "count(/*/*) = 1 and not(/*/text()[normalize-space() != ''])"
FIRST_TEXT_XPATH = "(//*[local-name()='text'])[1]"

PERIOD_SCHEMA = (
    "timeInterval struct<start: string>, resolution string, "
    "Point array<struct<position: string, quantity: string>>"
)
PERIODS_SCHEMA = f"Period array<struct<{PERIOD_SCHEMA}, {POINT_LIST}: array<string>>>"
XML_OPTIONS = {"ignoreNamespace": "true", "mode": "PERMISSIVE"}
WELL_FORMED_OPTIONS = {
    "ignoreNamespace": "true",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
}

# The first minute of the year 1 and the middle between it and the last one of the year 9999.
FIRST_MICROS = -62_135_596_800_000_000
MIDDLE_MICROS = 95_633_351_970_000_000
DEFAULT_RESOLUTION = "PT60M"
PERIOD_START_FORMAT = "yyyy-MM-dd'T'HH:mm'Z'"
REQUEST_TIME_FORMAT = "yyyyMMddHHmm"


# ---------------------------------------------------------------- requests


def area_neighbors(areas: DataFrame) -> DataFrame:
    """(area_code, area_eic, neighbor) for each distinct configured code."""
    return areas.select(
        "area_code",
        F.col("eic_code").alias("area_eic"),
        F.explode(F.array_distinct("neighbors")).alias("neighbor"),
    )


def export_direction(area: Column, neighbor: Column) -> Column:
    return F.concat(area, F.lit("_to_"), neighbor)


def import_direction(area: Column, neighbor: Column) -> Column:
    return F.concat(neighbor, F.lit("_to_"), area)


def request_grid(
    areas: DataFrame, zones: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    """Every document a half-open UTC date range needs.

    One row per area, day in [start, end), distinct configured neighbour
    code and direction, with the request parameters.  A code that is not a
    zone still gets rows, its identification code NULL.
    """
    n_days = (end - start).days
    zone_codes = (
        zones.select(F.col("zone_code").alias("neighbor"), F.col("eic_code").alias("zone_eic"))
    )
    pairs = area_neighbors(areas).join(zone_codes, "neighbor", "left")
    if n_days <= 0:
        pairs = pairs.filter(F.lit(False))
        days = F.array().cast("array<date>")
    else:
        days = F.sequence(F.lit(start), F.lit(end - dt.timedelta(days=1)))
    area, nb = F.col("area_code"), F.col("neighbor")
    sides = F.array(
        F.struct(
            export_direction(area, nb).alias("direction"),
            F.col("area_eic").alias("in_domain"),
            F.col("zone_eic").alias("out_domain"),
        ),
        F.struct(
            import_direction(area, nb).alias("direction"),
            F.col("zone_eic").alias("in_domain"),
            F.col("area_eic").alias("out_domain"),
        ),
    )
    # Spread the (small) pair list before it fans out into days.
    spread = pairs.repartition(pairs.sparkSession.sparkContext.defaultParallelism, "area_code", "neighbor")
    return (
        spread.select("area_code", "neighbor", F.inline(sides), F.explode(days).alias("day"))
        .select(
            "area_code",
            "day",
            "neighbor",
            "direction",
            F.lit(DOCUMENT_TYPE).alias("document_type"),
            F.date_format(F.col("day").cast("timestamp"), REQUEST_TIME_FORMAT).alias("period_start"),
            F.date_format(F.date_add("day", 1).cast("timestamp"), REQUEST_TIME_FORMAT).alias(
                "period_end"
            ),
            "in_domain",
            "out_domain",
        )
    )


def requested_responses(
    responses: DataFrame,
    areas: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Landed rows that answer a request of the grid for [start, end).

    The day bounds are pushed to the scan; membership in the areas'
    neighbour lists is a semi join against the list of configured pairs,
    which Spark broadcasts while it is small.
    """
    r = responses
    if start is not None:
        r = r.filter(F.col("day") >= F.lit(start))
    if end is not None:
        r = r.filter(F.col("day") < F.lit(end))
    # Areas are unique and their codes de-duplicated, so the pairs are distinct.
    pairs = (area_neighbors(areas).select("area_code", "neighbor"))
    area, nb, direction = F.col("area_code"), F.col("neighbor"), F.col("direction")
    return r.join(pairs, ["area_code", "neighbor"], "left_semi").filter(
        (direction == export_direction(area, nb)) | (direction == import_direction(area, nb))
    )


def latest_response(responses: DataFrame) -> DataFrame:
    """The response that counts per request: latest received_at, then id.

    Planned as a window group limit: each task keeps only its own best row
    per request before the shuffle, so resends and hot requests do not pile
    up in one task.
    """
    w = Window.partitionBy(*REQUEST_KEY).orderBy(
        F.col("received_at").desc(), F.col("response_id").desc()
    )
    return (
        responses.withColumn("_pick", F.row_number().over(w))
        .filter(F.col("_pick") == 1)
        .drop("_pick")
    )


# ------------------------------------------------------------------ triage


def without_prolog(xml: Column) -> Column:
    return F.regexp_replace(xml, PROLOG_PATTERN, "")


def plain_xml(xml: Column, body: Column | None = None) -> Column:
    """The body without comments and instructions; CDATA counts as text, never as elements.

    `body` is ``without_prolog`` of the document where it is a column already.
    """
    body = without_prolog(xml) if body is None else body
    text = F.regexp_replace(F.regexp_replace(body, PLAIN_CDATA_PATTERN, "$1"), UNREAD_PATTERN, "")
    return F.when(body.contains("<!") | body.contains("<?"), text).otherwise(body)


def root_name(plain: Column) -> Column:
    """Name of the outermost element of a body as ``plain_xml`` gives it."""
    return F.regexp_extract(F.substring_index(plain, ">", 1), ROOT_NAME_PATTERN, 1)


def listed_points(plain: Column, root: Column | None = None) -> Column:
    """A plain body with each row of simple Points as one element ``position=quantity;...``.

    An XML reader spends most of its time on the elements of Points.  The new elements
    stand where the old ones stood, with their prefix, so the body parses if and only if
    it did before.  Points written in another way, or with another prefix than the root's,
    stay as they are.
    """
    root = root_name(plain) if root is None else root
    prefix = F.regexp_extract(root, PREFIX_PATTERN, 0)
    pattern = F.replace(F.lit(POINT_PATTERN), F.lit("{0}"), F.replace(prefix, F.lit("."), F.lit(r"\.")))
    name = F.concat(prefix, F.lit(POINT_LIST))
    element = F.concat(F.lit("<"), name, F.lit(">$1=$2</"), name, F.lit(">"))
    single = F.regexp_replace(plain, pattern, element)
    joined = F.replace(single, F.concat(F.lit("</"), name, F.lit("><"), name, F.lit(">")), F.lit(";"))
    return F.when(plain.contains(POINT_LIST), plain).otherwise(joined)


def well_formed(
    xml: Column,
    plain: Column | None = None,
    root: Column | None = None,
    listed: Column | None = None,
    body: Column | None = None,
) -> Column:
    """True when the whole body parses as XML with exactly one root element.

    The body is parsed inside another element, so the parser has to reach its
    end.  One root is certain when its first closing tag ends the body; other
    bodies are asked for the number of their outermost elements.  `plain`, `root`, `listed`
    and `body` are the document's ``plain_xml``, ``root_name``, ``listed_points`` and
    ``without_prolog`` where they are columns already.
    """
    body = without_prolog(xml) if body is None else body
    plain = plain_xml(xml, body) if plain is None else plain
    root = root_name(plain) if root is None else root
    listed = listed_points(plain, root) if listed is None else listed
    inside = lambda text: F.concat(F.lit("<body>"), text, F.lit("</body>"))
    whole = inside(body)
    # what plain_xml takes out, such as comments, has to parse too
    checked = F.when(plain == body, inside(listed)).otherwise(whole)
    parses = F.from_xml(checked, "_corrupt_record string", WELL_FORMED_OPTIONS)["_corrupt_record"].isNull()
    closing = F.concat(F.lit("</"), root)
    rest = F.substring(listed, F.greatest(F.call_function("instr", listed, closing), F.lit(1)), F.length(listed))
    ended = F.regexp_replace(F.substring(rest, F.lit(1), F.length(root) + 64), r"\s", "") == F.concat(closing, F.lit(">"))
    certain = ended & (F.length(rest) <= F.length(root) + 64) & ~F.rlike(listed, F.lit(EMPTY_ROOT_PATTERN))
    one_root = F.when(certain, True).otherwise(F.xpath_boolean(whole, F.lit(ONE_ROOT_XPATH)))
    return F.coalesce(F.when((root != "") & parses, one_root), F.lit(False))


def triage_status(
    xml: Column,
    plain: Column | None = None,
    root: Column | None = None,
    listed: Column | None = None,
    body: Column | None = None,
) -> Column:
    return (
        F.when(~well_formed(xml, plain, root, listed, body), F.lit(STATUS_MALFORMED))
        .when((root_name(plain_xml(xml)) if root is None else root).contains(ACKNOWLEDGEMENT_ROOT), F.lit(STATUS_NO_DATA))
        .otherwise(F.lit(STATUS_OK))
    )


def no_data_reason(xml: Column) -> Column:
    """Text of the first element named 'text' at any depth, else 'unknown'."""
    text = F.xpath_string(xml, F.lit(FIRST_TEXT_XPATH))
    return F.coalesce(F.nullif(text, F.lit("")), F.lit(UNKNOWN_REASON))


def parse_position(text: Column) -> Column:
    """Point position: missing or empty means 1; unparsable text gives NULL."""
    return F.coalesce(F.nullif(F.trim(text), F.lit("")), F.lit("1")).try_cast("int")


def finite(value: Column) -> Column:
    return F.when(F.abs(value) < F.lit(float("inf")), value)  # NaN is greater than infinity


def parse_quantity(text: Column) -> Column:
    """Point quantity as double; missing, empty, unparsable or non-finite
    text (NaN, Infinity) gives NULL."""
    return finite(F.trim(text).try_cast("double"))


def _listed_point(text: Column) -> Column:
    position, quantity = F.substring_index(text, "=", 1), F.substring_index(text, "=", -1)
    return F.struct(position.alias("position"), quantity.alias("quantity"))


def parse_periods(listed: Column) -> Column:
    """Every Period element, at any depth, parsed with ``PERIOD_SCHEMA``.

    The Period fragments are cut out with a regular expression, joined under
    one wrapper element and parsed in a single ``from_xml`` call per
    document (namespace prefixes are ignored).  Texts stay as written; ``flow_points``
    types them.  `listed` is a body as ``listed_points`` gives it.
    """
    fragments = F.regexp_extract_all(listed, F.lit(PERIOD_PATTERN), 0)
    wrapped = F.concat(F.lit("<periods>"), F.array_join(fragments, ""), F.lit("</periods>"))
    periods = F.from_xml(wrapped, PERIODS_SCHEMA, XML_OPTIONS)["Period"]

    def points(period: Column) -> Column:
        simple = F.transform(F.split(F.array_join(period[POINT_LIST], ";"), ";"), _listed_point)
        others = F.coalesce(period["Point"], F.array().cast("array<struct<position: string, quantity: string>>"))
        return F.when(period[POINT_LIST].isNull(), period["Point"]).otherwise(F.concat(simple, others))

    return F.transform(
        periods, lambda p: F.struct(p["timeInterval"].alias("timeInterval"), p["resolution"].alias("resolution"), points(p).alias("Point"))
    )


def chosen_documents(responses: DataFrame, parse: bool = True) -> DataFrame:
    """One row per request with landed rows: the counting response, triaged.

    Columns: the request key, response_id, received_at, status, reason
    (only for no_data) and periods (only for ok: start, resolution and the
    Point texts of every Period).

    The latest response per request is picked first (a window group limit
    keeps each task's best row per request before the shuffle), so only the
    counting bodies are triaged and parsed, after the shuffle has spread
    them evenly over tasks.  With ``parse=False`` the bodies are only
    triaged and ``periods`` stays NULL.
    """
    return triaged(latest_response(responses), parse)


def triaged(responses: DataFrame, parse: bool = True) -> DataFrame:
    """Every given response with its status, reason and periods, as in ``chosen_documents``.

    The body, its plain form, its root and its form with listed points are columns of their
    own, so each is made once per document.
    """
    xml, body, plain, root, listed = (F.col(name) for name in ("xml", "body", "plain", "root", "listed"))
    status = F.col("status")
    bodies = responses.withColumn("body", without_prolog(xml)).withColumn("plain", plain_xml(xml, body))
    bodies = bodies.withColumn("root", root_name(plain)).withColumn("listed", listed_points(plain, root))
    return bodies.withColumn("status", triage_status(xml, plain, root, listed, body)).select(
        *REQUEST_KEY,
        "response_id",
        "received_at",
        "status",
        F.when(status == STATUS_NO_DATA, no_data_reason(xml)).alias("reason"),
        (
            F.when(status == STATUS_OK, parse_periods(listed))
            if parse
            else F.lit(None).cast(f"array<struct<{PERIOD_SCHEMA}>>")
        ).alias("periods"),
    )


def triage(grid: DataFrame, documents: DataFrame) -> DataFrame:
    """Status per request of the grid; requests without a row are missing."""
    found = documents.select(*REQUEST_KEY, "status", "reason", "response_id")
    return (
        grid.select(*REQUEST_KEY)
        .join(found, REQUEST_KEY, "left")
        .select(
            *REQUEST_KEY,
            F.coalesce(F.col("status"), F.lit(STATUS_MISSING)).alias("status"),
            "reason",
            F.col("response_id").cast("bigint").alias("response_id"),
        )
    )


def refetch_ranges(grid: DataFrame, triaged: DataFrame) -> DataFrame:
    """Maximal runs of days whose document is missing or malformed, per request series.

    Days of one run differ from their rank by the same date.  A series holds at
    most one row per day, so no window grows beyond the calendar.
    """
    series = ["area_code", "neighbor", "direction"]
    rank = F.row_number().over(Window.partitionBy(*series).orderBy("day"))
    status = F.col("status")
    unanswered = triaged.filter(status.isin(STATUS_MISSING, STATUS_MALFORMED))
    ranges = (
        unanswered.withColumn("run", F.date_sub("day", rank))
        .groupBy(*series, "run")
        .agg(
            F.min("day").alias("start_day"),
            F.date_add(F.max("day"), 1).alias("end_day"),
            F.count_if(status == STATUS_MISSING).alias("missing_days"),
            F.count_if(status == STATUS_MALFORMED).alias("malformed_days"),
        )
        .drop("run")
    )
    domains = grid.select(*series, "in_domain", "out_domain").distinct()
    return ranges.join(domains, series)


# ------------------------------------------------------------------ points


def _period_rows(documents: DataFrame) -> DataFrame:
    """One row per Period of the ok documents."""
    return documents.filter(F.col("status") == STATUS_OK).select(
        *REQUEST_KEY, "response_id", "received_at", F.explode("periods").alias("p")
    )


def step_minutes(resolution: Column) -> Column:
    """60 when the resolution text contains '60', else 15; missing is PT60M."""
    text = F.coalesce(F.nullif(resolution, F.lit("")), F.lit(DEFAULT_RESOLUTION))
    return F.when(text.contains("60"), F.lit(60)).otherwise(F.lit(15))


def point_micros(start: Column, position: Column, step: Column) -> Column:
    """Start plus position - 1 steps, in microseconds since 1970."""
    return F.unix_micros(start) + (position.cast("bigint") - 1) * step * 60_000_000


def in_calendar(micros: Column) -> Column:
    """True within the years 1 to 9999."""
    return F.abs(micros - MIDDLE_MICROS) <= MIDDLE_MICROS - FIRST_MICROS


def point_time(start: Column, position: Column, step: Column) -> Column:
    """Start plus position - 1 steps; NULL outside the years 1 to 9999."""
    micros = point_micros(start, position, step)
    return F.when(in_calendar(micros), F.timestamp_micros(micros))


def flow_points(documents: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per published point of each ok document.

    time = start + step * (position - 1); missing position is 1, missing
    quantity NULL.  A Period without a (parsable) start is skipped, skipped
    positions are not filled, and points landing on the same time all stay.
    `keep` names columns of the documents to carry along (such as ``day``).
    """
    periods = _period_rows(documents).select(
        *{**dict.fromkeys(REQUEST_KEY), **dict.fromkeys(keep)},
        F.try_to_timestamp(F.trim(F.col("p.timeInterval.start")), F.lit(PERIOD_START_FORMAT)).alias(
            "start"
        ),
        step_minutes(F.col("p.resolution")).alias("step"),
        F.col("p.Point").alias("points"),
    )
    pts = periods.filter(F.col("start").isNotNull()).select(
        "area_code", "neighbor", "direction", *keep, "start", "step", F.explode("points").alias("pt")
    )
    # Spark reads a text again wherever a formula names it, so both are columns before they are checked.
    typed = pts.select(
        "area_code",
        "neighbor",
        "direction",
        *keep,
        point_micros(F.col("start"), parse_position(F.col("pt.position")), F.col("step")).alias("micros"),
        F.trim(F.col("pt.quantity")).try_cast("double").alias("quantity"),
    )
    return typed.filter(in_calendar(F.col("micros"))).select(
        "area_code",
        F.timestamp_micros("micros").alias("timestamp_utc"),
        "neighbor",
        "direction",
        finite(F.col("quantity")).alias("flow_mwh"),
        *keep,
    )


def resolution_mix(documents: DataFrame) -> DataFrame:
    """Documents, periods and points by stated resolution per area and neighbour."""
    periods = _period_rows(documents).select(
        "area_code",
        "neighbor",
        "response_id",
        F.coalesce(F.col("p.resolution"), F.lit("missing")).alias("resolution"),
        F.coalesce(F.size("p.Point"), F.lit(0)).alias("n_points"),
    )
    n_points = F.when(F.col("n_points") < 0, 0).otherwise(F.col("n_points"))
    per_doc = periods.groupBy("area_code", "neighbor", "resolution", "response_id").agg(
        F.count(F.lit(1)).alias("periods"), F.sum(n_points).alias("points")
    )
    return per_doc.groupBy("area_code", "neighbor", "resolution").agg(
        F.count(F.lit(1)).alias("documents"),
        F.sum("periods").cast("bigint").alias("periods"),
        F.sum("points").cast("bigint").alias("points"),
    )


# ------------------------------------------------------------------ hourly


def hourly_flows(points: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Exports and imports per area, hour and neighbour (0.0 for an empty side).

    `keys` adds grouping columns carried by the points (such as ``day``).
    """
    is_export = F.startswith(F.col("direction"), F.concat(F.col("area_code"), F.lit("_to_")))
    q = F.col("flow_mwh")
    return (
        points.withColumn("hour_utc", F.date_trunc("hour", F.col("timestamp_utc")))
        .groupBy("area_code", "hour_utc", "neighbor", *keys)
        .agg(
            F.coalesce(F.sum(F.when(is_export, q)), F.lit(0.0)).alias("total_exports_mwh"),
            F.coalesce(F.sum(F.when(~is_export, q)), F.lit(0.0)).alias("total_imports_mwh"),
        )
    )


DOCUMENT_COLUMNS = ("day", "response_id", "received_at")


def document_hours(documents: DataFrame) -> DataFrame:
    """What each document says about each hour in which it has points.

    This is the way from an hour to all documents that touch it, however far from
    their own day.  ``flow_mwh`` is NULL where no point has a quantity.
    """
    points = flow_points(documents, keep=DOCUMENT_COLUMNS)
    hour = F.date_trunc("hour", "timestamp_utc").alias("timestamp_utc")
    return points.groupBy("area_code", "neighbor", "direction", *DOCUMENT_COLUMNS, hour).agg(
        F.sum("flow_mwh").alias("flow_mwh")
    )


def hourly_totals(hourly: DataFrame) -> DataFrame:
    """Exports, imports and net flow per area and hour over all neighbours."""
    return (
        hourly.groupBy("area_code", "hour_utc")
        .agg(
            F.sum("total_exports_mwh").alias("total_exports_mwh"),
            F.sum("total_imports_mwh").alias("total_imports_mwh"),
        )
        .withColumn("net_flow_mwh", F.col("total_exports_mwh") - F.col("total_imports_mwh"))
    )


def neighbor_avg_net_flow(hourly: DataFrame, zones: DataFrame) -> DataFrame:
    """Mean hourly net flow per area and known neighbour zone, with its name."""
    means = hourly.groupBy("area_code", "neighbor").agg(
        F.avg(F.col("total_exports_mwh") - F.col("total_imports_mwh")).alias("avg_net_flow_mwh")
    )
    names = (
        zones.select(F.col("zone_code").alias("neighbor"), "zone_name")
    )
    return means.join(names, "neighbor", "inner").select(
        "area_code", "neighbor", "zone_name", "avg_net_flow_mwh"
    )


def flow_map_edges(avg_flows: DataFrame, areas: DataFrame, zones: DataFrame) -> DataFrame:
    """One edge per area and known neighbour, width scaled within the area."""
    ends = (
        zones.select(
            F.col("zone_code").alias("neighbor"),
            F.col("latitude").alias("to_latitude"),
            F.col("longitude").alias("to_longitude"),
        )
    )
    starts = (
        areas.select(
            "area_code",
            F.col("latitude").alias("from_latitude"),
            F.col("longitude").alias("from_longitude"),
        )
    )
    flow = F.col("avg_net_flow_mwh")
    largest = F.max(F.abs(flow)).over(Window.partitionBy("area_code"))
    width = F.greatest(
        F.lit(1.0), F.coalesce(F.try_divide(F.abs(flow) * F.lit(10.0), largest), F.lit(1.0))
    )
    return (
        avg_flows.join(starts, "area_code", "inner")
        .join(ends, "neighbor", "inner")
        .select(
            "area_code",
            "neighbor",
            "zone_name",
            "from_latitude",
            "from_longitude",
            "to_latitude",
            "to_longitude",
            "avg_net_flow_mwh",
            F.when(flow > 0, F.lit("export")).otherwise(F.lit("import")).alias("flow_direction"),
            width.alias("width"),
        )
    )


def neighbors_without_data(areas: DataFrame, zones: DataFrame, hourly: DataFrame) -> DataFrame:
    """Configured neighbours of each area with no hourly flow row at all."""
    configured = area_neighbors(areas).select("area_code", "neighbor")
    present = hourly.select("area_code", "neighbor").distinct()
    names = (zones.select(F.col("zone_code").alias("neighbor"), "zone_name"))
    return (
        configured.join(present, ["area_code", "neighbor"], "left_anti")
        .join(names, "neighbor", "left")
        .select("area_code", "neighbor", "zone_name")
    )


def response_versions(responses: DataFrame) -> DataFrame:
    """Per request with landed rows: versions, resends, arrival span, the pick.

    Two aggregation levels, both with map-side partial aggregation: first
    per response id (collapsing resends), then per request.
    """
    per_id = responses.groupBy(*REQUEST_KEY, "response_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
    )
    pick = F.max_by(F.col("response_id"), F.struct(F.col("last_at"), F.col("response_id")))
    per_request = per_id.groupBy(*REQUEST_KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        (F.sum("rows") - F.count(F.lit(1))).alias("repeats"),
        F.min("first_at").alias("first_received_at"),
        F.max("last_at").alias("last_received_at"),
        pick.alias("chosen_response_id"),
        F.max(F.struct(F.col("last_at"), F.col("response_id"))).alias("_best"),
    )
    return per_request.select(
        *REQUEST_KEY,
        F.col("versions").cast("bigint").alias("versions"),
        F.col("repeats").cast("bigint").alias("repeats"),
        "first_received_at",
        "last_received_at",
        F.col("chosen_response_id").cast("bigint").alias("chosen_response_id"),
        F.datediff(F.to_date(F.col("_best.last_at")), F.col("day")).cast("bigint").alias("days_late"),
    )


def flow_day_span(spark: SparkSession, responses: DataFrame) -> tuple[dt.date, dt.date] | None:
    """[first day, last day + 1) over the landed responses, or None if empty."""
    row = responses.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    return row["lo"], row["hi"] + dt.timedelta(days=1)
