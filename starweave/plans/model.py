"""The music-store warehouse model: source keys and declared table schemas."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from ..functions.schemas import schema

STAMP = "date_integration"
WEB, STORE = "web", "store"
# Warehouse channel names, as the fact table spells them.
CHANNEL_NAMES = {WEB: "web", STORE: "magasin"}
OPEN_END = dt.date(2099, 12, 31)

# Business key of every source table.
SOURCE_KEYS: dict[str, tuple[str, ...]] = {
    "genre": ("genre_id",),
    "media_type": ("media_type_id",),
    "employee": ("employee_id",),
    "artist": ("artist_id",),
    "album": ("album_id",),
    "track": ("track_id",),
    "buyer": ("customer_id",),
    "playlist": ("playlist_id",),
    "playlist_track": ("playlist_id", "track_id"),
    "invoice": ("source_system", "invoice_id"),
    "invoice_line": ("source_system", "invoice_line_id"),
}
SOURCE_TABLES = tuple(SOURCE_KEYS)
CATALOG_TABLES = ("genre", "media_type", "artist", "album", "track")


def _schema(spec: str) -> T.StructType:
    return schema(spec)


DIM_DATE = _schema("InvoiceDate date, Day int, Month int, Year_ int, Hour_ int, weekday string")
DIM_PLAYLIST = _schema("nk_playlist_id bigint, Name string")
DIM_TRACK = _schema(
    "tk_track bigint, nk_track_id bigint, nk_album_id bigint, nk_artist_id bigint, "
    "nk_mediatype_id bigint, nk_genre_id bigint, TRACK_Name string, ALBUM_TITLE string, "
    "ARTIST_NAME string, MEDIATYPE_NAME string, GENRE_NAME string, TRACK_UNITPRICE decimal(10,2), "
    "TRACK_BYTES bigint, TRACK_MILLISECONDS bigint, Composer string, ALBUM_NAME string, "
    "start_date date, end_date date, is_active int"
)
DIM_CUSTOMER = _schema(
    "tk_customer bigint, nk_customer_id bigint, nk_employee_id bigint, FirstName string, "
    "LastName string, Company string, ADDRESS_LINE string, City string, STATE_PROV string, "
    "Country string, POSTAL_CODE string, Phone string, Fax string, Email string, "
    "Employee_FirstName string, Employee_LastName string, Employee_Title string"
)
BRIDGE_PLAYLIST_TRACK = _schema("nk_playlist_id bigint, tk_track bigint")
SALES = _schema(
    "tk_sales bigint, tk_track bigint, tk_customer bigint, date_ date, nk_invoice_id bigint, "
    "nk_invoice_line_id bigint, BillingAddress string, BillingCity string, BillingCountry string, "
    "BillingPostalCode string, UNIT_PRICE decimal(10,2), AMOUNT decimal(10,2), QUANTITY int, "
    "canal_vente string"
)
# Columns later loads add to an older fact table.
SALES_LATER_COLUMNS = (
    T.StructField("canal_vente", T.StringType()),
    T.StructField("UNIT_PRICE", T.DecimalType(10, 2)),
)

# Declared store staging tables: types, required columns and text limits.
STORE_INVOICE = _schema(
    "invoice_id bigint, customer_id bigint, invoice_date timestamp_ntz, billing_address string, "
    "billing_city string, billing_state string, billing_country string, "
    "billing_postal_code string, total decimal(10,2)"
)
STORE_INVOICE_LINE = _schema(
    "invoice_line_id bigint, invoice_id bigint, track_id bigint, unit_price decimal(10,2), quantity int"
)
STORE_INVOICE_REQUIRED = ("customer_id", "invoice_date", "total")
STORE_LINE_REQUIRED = ("track_id", "unit_price", "quantity")
# Maximum characters of the store invoice's text columns.
STORE_INVOICE_TEXT_LIMITS = {
    "billing_address": 70,
    "billing_city": 40,
    "billing_state": 40,
    "billing_country": 40,
    "billing_postal_code": 10,
}
