"""Declared schemas of the raw layer and the marts.

Every raw table binds CSV columns by position, so the column order below is
part of the contract with the files. Text columns may carry a length limit
(the ``varchar(n)`` of the load format); Spark does not enforce it on its own,
so the loaders and the mart writers check it explicitly.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

BIGINT = T.LongType()
DOUBLE = T.DoubleType()
STRING = T.StringType()
TS = T.TimestampNTZType()
DATE = T.DateType()
BOOL = T.BooleanType()
MONEY = T.DecimalType(10, 2)
RATING = T.DecimalType(3, 2)
PERCENT = T.DecimalType(5, 2)


@dataclass(frozen=True)
class Col:
    name: str
    dtype: T.DataType
    max_len: int | None = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Col, ...]
    key: tuple[str, ...] = ()

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def length_limits(self) -> dict[str, int]:
        return {c.name: c.max_len for c in self.columns if c.max_len is not None}


def _s(name: str, n: int | None = None) -> Col:
    return Col(name, STRING, n)


def _c(name: str, dtype: T.DataType) -> Col:
    return Col(name, dtype)


CATEGORIES_RAW = TableSpec("categories_raw", (
    _c("category_id", BIGINT), _s("category_name"), _s("shortname"), _s("sort_name"),
), key=("category_id",))

CITIES_RAW = TableSpec("cities_raw", (
    _s("city"), _c("city_id", BIGINT), _s("country"), _c("distance", DOUBLE),
    _c("latitude", DOUBLE), _s("localized_country_name"), _c("longitude", DOUBLE),
    _c("member_count", BIGINT), _c("ranking", BIGINT), _s("state"), _c("zip", BIGINT),
), key=("city_id",))

EVENTS_RAW = TableSpec("events_raw", (
    _s("event_id", 50), _c("created", TS), _s("description"), _c("duration", BIGINT),
    _s("event_url", 1000), _s("fee_accepts", 100), _c("fee_amount", MONEY),
    _s("fee_currency", 10), _s("fee_descripti", 255), _s("fee_label", 100),
    _c("fee_required", BIGINT), _c("group_created", TS), _c("group_group_lat", DOUBLE),
    _c("group_group_lon", DOUBLE), _c("group_id", BIGINT), _s("group_join_mode", 50),
    _s("group_name", 255), _s("group_urlname", 255), _s("group_who", 100),
    _c("headcount", BIGINT), _s("how_to_find_us"), _c("maybe_rsvp_count", BIGINT),
    _s("event_name", 255), _s("photo_url", 1000), _c("rating_average", DOUBLE),
    _c("rating_count", BIGINT), _c("rsvp_limit", BIGINT), _s("event_status", 50),
    _c("event_time", TS), _c("updated", TS), _c("utc_offset", BIGINT),
    _s("venue_address_1", 500), _s("venue_address_2", 500), _s("venue_city", 150),
    _s("venue_country", 10), _c("venue_id", BIGINT), _c("venue_lat", DOUBLE),
    _s("venue_localized_country_name", 100), _c("venue_lon", DOUBLE),
    _s("venue_name", 255), _s("venue_phone", 50), _c("venue_repinned", BIGINT),
    _s("venue_state", 50), _c("venue_zip", BIGINT), _s("visibility"),
    _c("waitlist_count", BIGINT), _s("why"), _c("yes_rsvp_count", BIGINT),
), key=("event_id",))

GROUPS_RAW = TableSpec("groups_raw", (
    _c("group_id", BIGINT), _c("category_id", BIGINT), _s("category_name", 150),
    _s("category_shortname", 150), _c("city_id", BIGINT), _s("city", 150),
    _s("country", 10), _c("created", TS), _s("description"),
    _s("group_photo_base_url", 1000), _s("group_photo_highres_link", 1000),
    _c("group_photo_photo_id", BIGINT), _s("group_photo_photo_link", 1000),
    _s("group_photo_thumb_link", 1000), _s("group_photo_type", 50), _s("join_mode", 50),
    _c("lat", DOUBLE), _s("link", 1000), _c("lon", DOUBLE), _c("members", BIGINT),
    _s("group_name", 255), _c("organizer_member_id", BIGINT), _s("organizer_name", 150),
    _s("organizer_photo_base_url", 1000), _s("organizer_photo_highres_link", 1000),
    _c("organizer_photo_photo_id", BIGINT), _s("organizer_photo_photo_link", 1000),
    _s("organizer_photo_thumb_link", 1000), _s("organizer_photo_type", 50),
    _c("rating", RATING), _s("state", 50), _s("timezone", 100), _s("urlname", 255),
    _c("utc_offset", BIGINT), _s("visibility", 50), _s("who", 100),
), key=("group_id",))

GROUPS_TOPICS_RAW = TableSpec("groups_topics_raw", (
    _c("topic_id", BIGINT), _s("topic_key"), _s("topic_name"), _c("group_id", BIGINT),
), key=("group_id", "topic_id"))

MEMBERS_RAW = TableSpec("members_raw", (
    _c("member_id", BIGINT), _s("bio"), _s("city", 150), _s("country", 10),
    _s("hometown", 255), _c("joined", TS), _c("lat", DOUBLE), _s("link", 1000),
    _c("lon", DOUBLE), _s("member_name", 255), _s("state", 50), _s("member_status", 50),
    _c("visited", TS), _c("group_id", BIGINT),
), key=("member_id", "group_id"))

MEMBERS_TOPICS_RAW = TableSpec("members_topics_raw", (
    _c("topic_id", BIGINT), _s("topic_key"), _s("topic_name"), _c("member_id", BIGINT),
), key=("member_id", "topic_id"))

TOPICS_RAW = TableSpec("topics_raw", (
    _c("topic_id", BIGINT), _s("description"), _s("link"), _c("members", BIGINT),
    _s("topic_name"), _s("urlkey"), _c("main_topic_id", BIGINT),
), key=("topic_id",))

VENUES_RAW = TableSpec("venues_raw", (
    _c("venue_id", BIGINT), _s("address_1", 500), _s("city", 150), _s("country", 10),
    _c("distance", DOUBLE), _c("lat", DOUBLE), _s("localized_country_name", 100),
    _c("lon", DOUBLE), _s("venue_name", 255), _c("rating", RATING),
    _c("rating_count", BIGINT), _s("state", 50), _s("zip", 20),
    _c("normalised_rating", DOUBLE),
), key=("venue_id",))

RAW_TABLES: dict[str, TableSpec] = {t.name: t for t in (
    CATEGORIES_RAW, CITIES_RAW, TOPICS_RAW, GROUPS_RAW, MEMBERS_RAW, VENUES_RAW,
    EVENTS_RAW, GROUPS_TOPICS_RAW, MEMBERS_TOPICS_RAW,
)}


@dataclass(frozen=True)
class MartSpec:
    """A mart described as data: its columns, key, and how a refresh treats it.

    ``update_cols`` lists the data columns a matched upsert overwrites; ``None``
    means every data column and ``()`` means only the stamp is refreshed.
    ``sample_percent`` is the share of the batch a refresh upserts (``None``:
    the whole batch).
    """

    table: TableSpec
    update_cols: tuple[str, ...] | None
    sample_percent: float | None
    stamp: str = field(default="processed_at")

    @property
    def name(self) -> str:
        return self.table.name

    @property
    def key(self) -> tuple[str, ...]:
        return self.table.key

    @property
    def data_cols(self) -> list[str]:
        return [c.name for c in self.table.columns if c.name not in self.key]

    @property
    def schema(self) -> T.StructType:
        return T.StructType(self.table.schema.fields + [T.StructField(self.stamp, TS, True)])

    @property
    def batch_schema(self) -> T.StructType:
        return self.table.schema


DIM_GROUPS = MartSpec(TableSpec("dim_groups", (
    _c("group_id", BIGINT), _s("group_name", 255), _s("category_name", 150),
    _s("city_name", 150), _s("country_code", 10), _c("total_members", BIGINT),
    _c("group_rating", RATING), _s("organizer_name", 150),
), key=("group_id",)), update_cols=("group_name", "total_members", "group_rating"),
    sample_percent=20)

DIM_MEMBERS = MartSpec(TableSpec("dim_members", (
    _c("member_id", BIGINT), _s("member_name", 255), _s("city", 150), _s("country", 10),
    _s("member_status", 50), _c("joined_date", DATE), _c("has_bio", BOOL),
), key=("member_id",)), update_cols=("member_name", "city", "member_status"),
    sample_percent=15)

EVENTS_ANALYTICS = MartSpec(TableSpec("events_analytics", (
    _s("event_id", 50), _s("event_name", 255), _s("event_status", 255),
    _s("group_name", 255), _s("category_name", 255), _s("venue_name", 255),
    _s("venue_city", 150), _s("venue_state", 255), _c("fee_amount", MONEY),
    _c("maybe_rsvp_count", BIGINT), _c("duration_minutes", BIGINT),
    _c("estimated_potential_revenue", MONEY), _c("group_engagement_rate", PERCENT),
    _c("is_premium_event", BOOL), _c("rsvp_occupancy_rate", PERCENT),
), key=("event_id",)), update_cols=None, sample_percent=10)

FACT_MEMBERSHIP_ENGAGEMENT = MartSpec(TableSpec("fact_membership_engagement", (
    _c("member_id", BIGINT), _c("group_id", BIGINT), _s("member_name", 255),
    _s("group_name", 255), _s("city_name", 150), _c("days_since_joined", BIGINT),
    _c("is_active_member", BOOL),
), key=("member_id", "group_id")),
    update_cols=("member_name", "group_name", "days_since_joined", "is_active_member"),
    sample_percent=10)

DIM_TOPICS_BRIDGE = MartSpec(TableSpec("dim_topics_bridge", (
    _c("group_id", BIGINT), _c("topic_id", BIGINT), _s("group_name", 255),
    _s("topic_name", 255), _s("category_name", 150),
), key=("group_id", "topic_id")), update_cols=(), sample_percent=20)

AGG_VENUE_GEOMARKETING = MartSpec(TableSpec("agg_venue_geomarketing", (
    _c("venue_id", BIGINT), _s("venue_name", 255), _s("city_name", 150),
    _s("state_code", 50), _c("total_events_held", BIGINT), _c("avg_venue_rating", RATING),
    _c("total_rsvps_hosted", BIGINT),
), key=("venue_id",)),
    update_cols=("total_events_held", "avg_venue_rating", "total_rsvps_hosted"),
    sample_percent=None)

MARTS: dict[str, MartSpec] = {m.name: m for m in (
    DIM_GROUPS, DIM_MEMBERS, EVENTS_ANALYTICS, FACT_MEMBERSHIP_ENGAGEMENT,
    DIM_TOPICS_BRIDGE, AGG_VENUE_GEOMARKETING,
)}
