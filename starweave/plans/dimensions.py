"""Dimension rows of the music-store warehouse, as DataFrame transformations.

Every function takes operational tables (snapshot logs with a load stamp)
and returns rows in the warehouse's declared columns.  Source logs are
reduced to their latest row per key before any join, so repeated snapshots
never multiply rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import parse_timestamp, weekday_name
from ..operators.dedupe import latest_per_key
from ..operators.keys import assign_dense_keys
from ..operators.scd2 import Scd2Columns
from . import model

TRACK_SCD2 = Scd2Columns(natural_key="nk_track_id", surrogate_key="tk_track", tracked=("TRACK_UNITPRICE",))


def with_invoice_ts(invoices: DataFrame, text_col: str = "invoice_date", out: str = "invoice_ts") -> DataFrame:
    """Invoices with their date text parsed (NULL where unreadable)."""
    return invoices.withColumn(out, parse_timestamp(text_col))


def date_rows(timestamps: DataFrame, ts_col: str = "invoice_ts") -> DataFrame:
    """One row per calendar date with calendar parts; the hour is the day's earliest."""
    days = (
        timestamps.where(F.col(ts_col).isNotNull())
        .groupBy(F.to_date(ts_col).alias("InvoiceDate"))
        .agg(F.min(ts_col).alias("__first"))
    )
    return days.select(
        "InvoiceDate",
        F.dayofmonth("InvoiceDate").alias("Day"),
        F.month("InvoiceDate").alias("Month"),
        F.year("InvoiceDate").alias("Year_"),
        F.hour("__first").alias("Hour_"),
        weekday_name(F.col("InvoiceDate")).alias("weekday"),
    )


def dim_date(invoices: DataFrame, channel: str = model.WEB) -> DataFrame:
    """The date dimension from one channel's invoices (all loads)."""
    rows = invoices.where(F.col("source_system") == channel).select("invoice_date")
    return date_rows(with_invoice_ts(rows))


def dim_playlist(playlists: DataFrame) -> DataFrame:
    """Latest name of every playlist, as stored."""
    latest = latest_per_key(playlists.select("playlist_id", "name", model.STAMP), ["playlist_id"])
    return latest.select(F.col("playlist_id").alias("nk_playlist_id"), F.col("name").alias("Name"))


def flatten_tracks(
    tracks: DataFrame,
    albums: DataFrame,
    artists: DataFrame,
    genres: DataFrame,
    media_types: DataFrame,
) -> DataFrame:
    """Track rows (one per track) with album, artist, genre and media type names.

    Lookups are optional: a missing or unknown id gives NULL names.  The
    lookup inputs must hold one row per id.
    """
    album = albums.select(
        F.col("album_id").alias("__album_id"),
        F.col("title").alias("ALBUM_TITLE"),
        F.col("artist_id").alias("nk_artist_id"),
    )
    artist = artists.select(F.col("artist_id").alias("__artist_id"), F.col("name").alias("ARTIST_NAME"))
    genre = genres.select(F.col("genre_id").alias("__genre_id"), F.col("name").alias("GENRE_NAME"))
    media = media_types.select(
        F.col("media_type_id").alias("__media_type_id"), F.col("name").alias("MEDIATYPE_NAME")
    )
    flat = (
        tracks.join(album, tracks["album_id"] == album["__album_id"], "left")
        .join(artist, F.col("nk_artist_id") == artist["__artist_id"], "left")
        .join(genre, tracks["genre_id"] == genre["__genre_id"], "left")
        .join(media, tracks["media_type_id"] == media["__media_type_id"], "left")
    )
    return flat.select(
        F.col("track_id").alias("nk_track_id"),
        F.col("album_id").alias("nk_album_id"),
        F.col("nk_artist_id"),
        F.col("media_type_id").alias("nk_mediatype_id"),
        F.col("genre_id").alias("nk_genre_id"),
        F.col("name").alias("TRACK_Name"),
        F.col("ALBUM_TITLE"),
        F.col("ARTIST_NAME"),
        F.col("MEDIATYPE_NAME"),
        F.col("GENRE_NAME"),
        F.col("unit_price").alias("TRACK_UNITPRICE"),
        F.col("bytes").alias("TRACK_BYTES"),
        F.col("milliseconds").alias("TRACK_MILLISECONDS"),
        F.col("composer").alias("Composer"),
        F.col("ALBUM_TITLE").alias("ALBUM_NAME"),
    )


def latest_lookups(read, up_to: Column | None = None) -> dict[str, DataFrame]:
    """Latest album, artist, genre and media type rows, optionally as of a stamp."""
    out = {}
    for name in ("album", "artist", "genre", "media_type"):
        rows = read(name)
        if up_to is not None:
            rows = rows.where(F.col(model.STAMP) <= up_to)
        out[name] = latest_per_key(rows, list(model.SOURCE_KEYS[name]))
    return out


def track_snapshot(tracks: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Flattened dimension attributes for tracks already reduced to one row each."""
    return flatten_tracks(tracks, lookups["album"], lookups["artist"], lookups["genre"], lookups["media_type"])


def latest_tracks(read) -> DataFrame:
    """Latest row of every track, including tracks that left the source."""
    return latest_per_key(read("track"), ["track_id"])


def first_track_versions(snapshot: DataFrame, run_date: dt.date) -> DataFrame:
    """Open versions for every snapshot track, keyed 1..n by track id."""
    keyed = assign_dense_keys(snapshot, ["nk_track_id"], "tk_track", 0)
    return keyed.select(
        *[
            F.lit(run_date).alias(c)
            if c == "start_date"
            else F.lit(model.OPEN_END).alias(c)
            if c == "end_date"
            else F.lit(1).alias(c)
            if c == "is_active"
            else F.col(c)
            for c in model.DIM_TRACK.fieldNames()
        ]
    )


def dim_customer(buyers: DataFrame, employees: DataFrame) -> DataFrame:
    """Latest customer rows with their support employee; keys 1..n by customer id."""
    keyed = assign_dense_keys(dim_customer_rows(buyers, employees), ["nk_customer_id"], "tk_customer", 0)
    return keyed.select(*model.DIM_CUSTOMER.fieldNames())


def dim_customer_rows(buyers: DataFrame, employees: DataFrame) -> DataFrame:
    """Customer dimension columns (without key) from the latest customer rows."""
    latest = latest_per_key(buyers, ["customer_id"])
    staff = latest_per_key(employees, ["employee_id"]).select(
        F.col("employee_id").alias("__employee_id"),
        F.col("first_name").alias("Employee_FirstName"),
        F.col("last_name").alias("Employee_LastName"),
        F.col("title").alias("Employee_Title"),
    )
    joined = latest.join(staff, latest["support_rep_id"] == staff["__employee_id"], "left")
    return joined.select(
        F.col("customer_id").alias("nk_customer_id"),
        F.col("support_rep_id").alias("nk_employee_id"),
        F.col("first_name").alias("FirstName"),
        F.col("last_name").alias("LastName"),
        F.col("company").alias("Company"),
        F.col("address").alias("ADDRESS_LINE"),
        F.col("city").alias("City"),
        F.col("state").alias("STATE_PROV"),
        F.col("country").alias("Country"),
        F.col("postal_code").alias("POSTAL_CODE"),
        F.col("phone").alias("Phone"),
        F.col("fax").alias("Fax"),
        F.col("email").alias("Email"),
        "Employee_FirstName",
        "Employee_LastName",
        "Employee_Title",
    )


def membership_pairs(playlist_tracks: DataFrame) -> DataFrame:
    """Distinct (playlist, track) pairs over every load."""
    return playlist_tracks.select("playlist_id", "track_id").distinct()


def bridge_playlist_track(playlist_tracks: DataFrame, track_dim: DataFrame) -> DataFrame:
    """Every playlist mapped to every version of each of its tracks.

    Pairs are distinct and a version key belongs to one track, so the
    result has no repeated (playlist, version) pairs without another pass.
    """
    versions = track_dim.select(F.col("nk_track_id").alias("track_id"), "tk_track")
    pairs = membership_pairs(playlist_tracks)
    return pairs.join(versions, "track_id", "inner").select(F.col("playlist_id").alias("nk_playlist_id"), "tk_track")
