"""The three rental entities: raw feed layout, typed schema, keys and tracked columns."""

from __future__ import annotations

from dataclasses import dataclass

AUDIT = ("ingested_at", "source_file")
RESCUE = "_rescued_data"


@dataclass(frozen=True)
class Entity:
    name: str                              # plural entity name, also the landing folder
    feed: str                              # raw feed table
    key: str                               # business key column
    raw_columns: tuple[str, ...]           # business columns in raw feed (CSV) order
    typed: tuple[tuple[str, str], ...]     # typed business columns in model order, with kind
    derived: str                           # column silver adds
    derived_after: str                     # column the derived one follows in the SQL track
    tracked: tuple[str, ...]               # columns whose change opens a snapshot version

    @property
    def feed_columns(self) -> tuple[str, ...]:
        return self.raw_columns + AUDIT + (RESCUE,)

    @property
    def typed_columns(self) -> tuple[str, ...]:
        return tuple(c for c, _ in self.typed) + AUDIT

    @property
    def kinds(self) -> dict[str, str]:
        return dict(self.typed)

    def silver_columns(self) -> tuple[str, ...]:
        out = []
        for c in self.typed_columns:
            out.append(c)
            if c == self.derived_after:
                out.append(self.derived)
        return tuple(out)

    def stream_silver_columns(self) -> tuple[str, ...]:
        """Column order of the streaming track: derived column last."""
        return self.typed_columns + (self.derived,)


BOOKINGS = Entity(
    name="bookings",
    feed="booking_feed",
    key="booking_id",
    raw_columns=("booking_id", "listing_id", "booking_date", "nights_booked", "booking_amount",
                 "cleaning_fee", "service_fee", "booking_status", "created_at"),
    typed=(("booking_id", "text"), ("listing_id", "bigint"), ("booking_date", "date"),
           ("nights_booked", "int"), ("booking_amount", "double"), ("cleaning_fee", "double"),
           ("service_fee", "double"), ("booking_status", "text"), ("created_at", "timestamp")),
    derived="total_amount",
    derived_after="service_fee",
    tracked=(),
)

HOSTS = Entity(
    name="hosts",
    feed="host_feed",
    key="host_id",
    raw_columns=("host_id", "host_name", "host_since", "is_superhost", "response_rate",
                 "created_at"),
    typed=(("host_id", "bigint"), ("host_name", "text"), ("host_since", "date"),
           ("is_superhost", "boolean"), ("response_rate", "double"), ("created_at", "timestamp")),
    derived="response_rate_tag",
    derived_after="response_rate",
    tracked=("host_name", "is_superhost", "response_rate", "response_rate_tag"),
)

LISTINGS = Entity(
    name="listings",
    feed="listing_feed",
    key="listing_id",
    raw_columns=("listing_id", "host_id", "property_type", "room_type", "city", "country",
                 "accommodates", "bedrooms", "bathrooms", "price_per_night", "created_at"),
    typed=(("listing_id", "bigint"), ("host_id", "bigint"), ("property_type", "text"),
           ("room_type", "text"), ("city", "text"), ("country", "text"),
           ("accommodates", "int"), ("bathrooms", "double"), ("bedrooms", "double"),
           ("price_per_night", "double"), ("created_at", "timestamp")),
    derived="price_per_night_tag",
    derived_after="price_per_night",
    tracked=("price_per_night", "price_per_night_tag", "room_type", "bedrooms", "bathrooms",
             "accommodates", "city", "country"),
)

ENTITIES = {e.name: e for e in (HOSTS, LISTINGS, BOOKINGS)}
