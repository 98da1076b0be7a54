"""DuckDB statements of what the jobs return, used to test them.

Each constant is one SQL query over the source tables (registered as views
under their own names), named for what it computes.  The statements are
written the plain relational way (window ``row_number`` for latest rows and
keys) so they check the Spark jobs by an independent route.
"""

from __future__ import annotations


def parse_ts(text: str) -> str:
    """DuckDB expression: the invoice date layouts, first valid one wins."""
    t = f"trim({text})"
    return (
        "(CASE "
        rf"WHEN regexp_full_match({t}, '\d{{4}}-\d{{2}}-\d{{2}}([ T]\d{{2}}:\d{{2}}:\d{{2}})?') "
        f"THEN try_strptime(replace({t}, 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) "
        rf"WHEN regexp_full_match({t}, '\d{{4}}/\d{{1,2}}/\d{{1,2}} \d{{2}}:\d{{2}}:\d{{2}}') "
        f"THEN try_strptime({t}, '%Y/%m/%d %H:%M:%S') "
        rf"WHEN regexp_full_match({t}, '\d{{1,2}}/\d{{1,2}}/\d{{4}} \d{{2}}:\d{{2}}') "
        f"THEN coalesce(try_strptime({t}, '%m/%d/%Y %H:%M'), try_strptime({t}, '%d/%m/%Y %H:%M')) "
        "END)"
    )


def latest(table: str, keys: str, where: str = "TRUE") -> str:
    """Latest row per key (greatest stamp) of a table, as a subquery."""
    return (
        f"(SELECT * EXCLUDE (__rn) FROM (SELECT *, row_number() OVER "
        f"(PARTITION BY {keys} ORDER BY date_integration DESC NULLS LAST) AS __rn FROM {table} WHERE {where}) "
        f"WHERE __rn = 1)"
    )


_TRACK_KEYS = "(SELECT track_id, row_number() OVER (ORDER BY track_id) AS tk_track FROM (SELECT DISTINCT track_id FROM track))"
_CUSTOMER_KEYS = (
    "(SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS tk_customer "
    "FROM (SELECT DISTINCT customer_id FROM buyer))"
)


def _sale_lines(channel: str) -> str:
    lines = latest("invoice_line", "source_system, invoice_line_id", f"source_system = '{channel}'")
    heads = latest("invoice", "source_system, invoice_id", f"source_system = '{channel}'")
    return (
        f"(SELECT l.*, i.customer_id, i.billing_address, i.billing_city, i.billing_country, "
        f"i.billing_postal_code, {parse_ts('i.invoice_date')} AS ts FROM {lines} l JOIN {heads} i "
        f"ON l.invoice_id = i.invoice_id)"
    )


def _facts(channel: str, channel_name: str, unit_price: bool, extra_filter: str = "TRUE") -> str:
    price = "j.unit_price" if unit_price else "CAST(NULL AS DECIMAL(10,2))"
    return (
        f"(SELECT tk.tk_track, ck.tk_customer, CAST(j.ts AS DATE) AS date_, j.invoice_id AS nk_invoice_id, "
        f"j.invoice_line_id AS nk_invoice_line_id, j.billing_address AS BillingAddress, "
        f"j.billing_city AS BillingCity, j.billing_country AS BillingCountry, "
        f"j.billing_postal_code AS BillingPostalCode, {price} AS UNIT_PRICE, "
        f"CAST(j.unit_price * j.quantity AS DECIMAL(10,2)) AS AMOUNT, j.quantity AS QUANTITY, "
        f"'{channel_name}' AS canal_vente "
        f"FROM {_sale_lines(channel)} j JOIN {_TRACK_KEYS} tk ON j.track_id = tk.track_id "
        f"JOIN {_CUSTOMER_KEYS} ck ON j.customer_id = ck.customer_id WHERE j.ts IS NOT NULL AND {extra_filter})"
    )


_WEB = f"(SELECT row_number() OVER (ORDER BY nk_invoice_line_id) AS tk_sales, * FROM {_facts('web', 'web', True)})"
_STORE = (
    f"(SELECT (SELECT count(*) FROM {_WEB}) + row_number() OVER (ORDER BY nk_invoice_line_id) AS tk_sales, * "
    f"FROM {_facts('store', 'magasin', False, 'j.quantity IS NOT NULL')})"
)
_TWO_CHANNEL = f"(SELECT * FROM {_WEB} UNION ALL SELECT * FROM {_STORE})"

WEB_SALES_FACTS = f"SELECT * FROM {_WEB}"
STORE_SALES_FACTS = f"SELECT * FROM {_STORE}"
TWO_CHANNEL_SALES_FACTS = f"SELECT * FROM {_TWO_CHANNEL}"

_KNOWN_AT_LOAD = (
    "(SELECT * EXCLUDE (__rn) FROM (SELECT load, r.*, row_number() OVER (PARTITION BY load, {key} "
    "ORDER BY date_integration DESC) AS __rn FROM loads JOIN {table} r ON date_integration <= load "
    "WHERE source_system = 'store') WHERE __rn = 1)"
)
STORE_LINES_THAT_WAITED = f"""
WITH loads AS (
    SELECT date_integration AS load FROM invoice UNION SELECT date_integration FROM invoice_line
    UNION SELECT date_integration FROM buyer UNION SELECT date_integration FROM track
), tracks AS (SELECT track_id, min(date_integration) AS since FROM track GROUP BY track_id),
customers AS (SELECT customer_id, min(date_integration) AS since FROM buyer GROUP BY customer_id),
tried AS (
    SELECT l.load, l.invoice_line_id, coalesce(t.since <= l.load, false) AS has_track,
        coalesce(c.since <= l.load, false) AS has_customer
    FROM {_KNOWN_AT_LOAD.format(key="invoice_line_id", table="invoice_line")} l
    JOIN {_KNOWN_AT_LOAD.format(key="invoice_id", table="invoice")} i ON l.load = i.load AND l.invoice_id = i.invoice_id
    LEFT JOIN tracks t ON l.track_id = t.track_id LEFT JOIN customers c ON i.customer_id = c.customer_id
    WHERE {parse_ts("i.invoice_date")} IS NOT NULL AND l.quantity IS NOT NULL
), loaded AS (
    SELECT invoice_line_id, min(load) FILTER (has_track AND has_customer) AS loaded_at FROM tried GROUP BY invoice_line_id
)
SELECT invoice_line_id AS nk_invoice_line_id, min(load) AS waiting_since,
    arg_min(CASE WHEN has_track THEN 'customer' WHEN has_customer THEN 'track' ELSE 'both' END, load) AS missing,
    any_value(loaded_at) AS loaded_at
FROM tried JOIN loaded USING (invoice_line_id)
WHERE loaded_at IS NULL OR load < loaded_at
GROUP BY invoice_line_id
"""

_LATEST_TRACK = latest("track", "track_id")
_FLAT_TRACKS = (
    f"(SELECT t.track_id, t.album_id, al.artist_id, t.media_type_id, t.genre_id, t.name AS track_name, "
    f"al.title AS album_title, ar.name AS artist_name, m.name AS media_type_name, g.name AS genre_name, "
    f"t.unit_price, t.bytes, t.milliseconds, t.composer "
    f"FROM {{tracks}} t LEFT JOIN {latest('album', 'album_id')} al ON t.album_id = al.album_id "
    f"LEFT JOIN {latest('artist', 'artist_id')} ar ON al.artist_id = ar.artist_id "
    f"LEFT JOIN {latest('genre', 'genre_id')} g ON t.genre_id = g.genre_id "
    f"LEFT JOIN {latest('media_type', 'media_type_id')} m ON t.media_type_id = m.media_type_id)"
)
_TRACK_DIM = (
    "(SELECT row_number() OVER (ORDER BY track_id) AS tk_track, track_id AS nk_track_id, album_id AS nk_album_id, "
    "artist_id AS nk_artist_id, media_type_id AS nk_mediatype_id, genre_id AS nk_genre_id, track_name AS TRACK_Name, "
    "album_title AS ALBUM_TITLE, artist_name AS ARTIST_NAME, media_type_name AS MEDIATYPE_NAME, "
    "genre_name AS GENRE_NAME, unit_price AS TRACK_UNITPRICE, bytes AS TRACK_BYTES, milliseconds AS TRACK_MILLISECONDS, "
    "composer AS Composer, album_title AS ALBUM_NAME, DATE '2024-10-16' AS start_date, DATE '2099-12-31' AS end_date, "
    f"1 AS is_active FROM {_FLAT_TRACKS.format(tracks=_LATEST_TRACK)})"
)
FIRST_TRACK_DIMENSION = f"SELECT * FROM {_TRACK_DIM}"

DENORMALIZED_TRACKS = (
    "SELECT track_id, album_id, artist_id, genre_id, media_type_id, track_name, album_title, artist_name, "
    f"genre_name, media_type_name FROM {_FLAT_TRACKS.format(tracks=_LATEST_TRACK)}"
)

_CUSTOMER_DIM = (
    "(SELECT row_number() OVER (ORDER BY c.customer_id) AS tk_customer, c.customer_id AS nk_customer_id, "
    "c.support_rep_id AS nk_employee_id, c.first_name AS FirstName, c.last_name AS LastName, c.company AS Company, "
    "c.address AS ADDRESS_LINE, c.city AS City, c.state AS STATE_PROV, c.country AS Country, "
    "c.postal_code AS POSTAL_CODE, c.phone AS Phone, c.fax AS Fax, c.email AS Email, "
    "e.first_name AS Employee_FirstName, e.last_name AS Employee_LastName, e.title AS Employee_Title "
    f"FROM {latest('buyer', 'customer_id')} c LEFT JOIN {latest('employee', 'employee_id')} e "
    "ON c.support_rep_id = e.employee_id)"
)
CUSTOMER_DIMENSION = f"SELECT * FROM {_CUSTOMER_DIM}"
DENORMALIZED_CUSTOMERS = (
    "SELECT nk_customer_id AS customer_id, nk_employee_id AS support_rep_id, FirstName AS first_name, "
    "LastName AS last_name, Employee_FirstName AS employee_first_name, Employee_LastName AS employee_last_name, "
    f"Employee_Title AS employee_title FROM {_CUSTOMER_DIM}"
)


def _date_rows(where: str) -> str:
    return (
        f"(SELECT CAST(ts AS DATE) AS InvoiceDate, min(ts) AS first_ts FROM "
        f"(SELECT {parse_ts('invoice_date')} AS ts FROM invoice WHERE {where}) WHERE ts IS NOT NULL GROUP BY 1)"
    )


def _date_dim(rows: str) -> str:
    return (
        "SELECT InvoiceDate, CAST(day(InvoiceDate) AS INT) AS Day, CAST(month(InvoiceDate) AS INT) AS Month, "
        "CAST(year(InvoiceDate) AS INT) AS Year_, CAST(hour(first_ts) AS INT) AS Hour_, "
        f"dayname(InvoiceDate) AS weekday FROM {rows}"
    )


WEB_DATE_DIMENSION = _date_dim(_date_rows("source_system = 'web'"))
DATE_DIMENSION_WITH_STORE_DATES = (
    f"{WEB_DATE_DIMENSION} UNION ALL "
    + _date_dim(
        f"(SELECT * FROM {_date_rows("source_system = 'store'")} "
        f"WHERE InvoiceDate NOT IN (SELECT InvoiceDate FROM {_date_rows("source_system = 'web'")}))"
    )
)
STORE_DATES_MISSING_FROM_WEB = (
    f"SELECT InvoiceDate AS invoice_date, first_ts FROM {_date_rows("source_system = 'store'")} "
    f"WHERE InvoiceDate NOT IN (SELECT InvoiceDate FROM {_date_rows("source_system = 'web'")})"
)
PLAYLIST_DIMENSION = f"SELECT playlist_id AS nk_playlist_id, name AS Name FROM {latest('playlist', 'playlist_id')}"
PLAYLIST_TRACK_BRIDGE = (
    f"SELECT DISTINCT p.playlist_id AS nk_playlist_id, d.tk_track FROM (SELECT DISTINCT playlist_id, track_id "
    f"FROM playlist_track) p JOIN {_TRACK_DIM} d ON p.track_id = d.nk_track_id"
)

_STAR_TRACK = f"(SELECT s.*, d.* EXCLUDE (tk_track) FROM {_TWO_CHANNEL} s LEFT JOIN {_TRACK_DIM} d USING (tk_track))"
REVENUE_BY_CHANNEL_YEAR_GENRE = (
    "SELECT canal_vente, CAST(year(date_) AS INT) AS year, GENRE_NAME AS genre_name, "
    "CAST(sum(AMOUNT) AS DECIMAL(38,2)) AS revenue, CAST(sum(QUANTITY) AS BIGINT) AS quantity, "
    f"count(*) AS facts FROM {_STAR_TRACK} GROUP BY ALL"
)
MONTHLY_REVENUE_BY_CHANNEL = (
    "SELECT canal_vente, CAST(date_trunc('month', date_) AS DATE) AS month, CAST(sum(AMOUNT) AS DECIMAL(38,2)) AS revenue, "
    "CAST(sum(QUANTITY) AS BIGINT) AS quantity, count(DISTINCT nk_invoice_id) AS invoices, "
    f"count(DISTINCT tk_customer) AS customers FROM {_TWO_CHANNEL} GROUP BY ALL"
)
REVENUE_BY_ARTIST = (
    "SELECT nk_artist_id, min(ARTIST_NAME) AS artist_name, CAST(sum(AMOUNT) AS DECIMAL(38,2)) AS revenue, "
    f"CAST(sum(QUANTITY) AS BIGINT) AS quantity, count(DISTINCT nk_track_id) AS tracks FROM {_STAR_TRACK} GROUP BY ALL"
)
TOP_TRACKS_BY_REVENUE = (
    "SELECT canal_vente, year, CAST(rank AS INT) AS rank, nk_track_id, track_name, revenue FROM ("
    "SELECT *, row_number() OVER (PARTITION BY canal_vente, year ORDER BY revenue DESC NULLS LAST, nk_track_id) AS rank "
    "FROM (SELECT canal_vente, CAST(year(date_) AS INT) AS year, nk_track_id, min(TRACK_Name) AS track_name, "
    f"CAST(sum(AMOUNT) AS DECIMAL(38,2)) AS revenue FROM {_STAR_TRACK} GROUP BY ALL)) WHERE rank <= 10"
)
CUSTOMER_LIFETIME_VALUE = (
    "SELECT s.tk_customer, c.nk_customer_id, min(date_) AS first_date, max(date_) AS last_date, "
    "count(DISTINCT (canal_vente, nk_invoice_id)) AS invoices, CAST(sum(AMOUNT) AS DECIMAL(38,2)) AS revenue, "
    f"CAST(count(DISTINCT canal_vente) AS INT) AS channels FROM {_TWO_CHANNEL} s "
    f"LEFT JOIN {_CUSTOMER_DIM} c USING (tk_customer) GROUP BY ALL"
)
REVENUE_BY_SUPPORT_EMPLOYEE = (
    "SELECT c.nk_employee_id, min(Employee_FirstName) AS employee_first_name, min(Employee_LastName) AS employee_last_name, "
    "min(Employee_Title) AS employee_title, count(DISTINCT s.tk_customer) AS customers, "
    f"CAST(sum(AMOUNT) AS DECIMAL(38,2)) AS revenue FROM {_TWO_CHANNEL} s LEFT JOIN {_CUSTOMER_DIM} c "
    "USING (tk_customer) GROUP BY ALL"
)
REVENUE_BY_BILLING_COUNTRY = (
    "SELECT canal_vente, upper(trim(BillingCountry)) AS country, CAST(sum(AMOUNT) AS DECIMAL(38,2)) AS revenue, "
    f"count(*) AS facts, count(DISTINCT nk_invoice_id) AS invoices FROM {_TWO_CHANNEL} GROUP BY ALL"
)
PLAYLIST_REVENUE = (
    "SELECT b.nk_playlist_id, p.Name AS name, count(*) AS facts, CAST(sum(s.AMOUNT) AS DECIMAL(38,2)) AS revenue "
    f"FROM {_TWO_CHANNEL} s JOIN ({PLAYLIST_TRACK_BRIDGE}) b ON s.tk_track = b.tk_track "
    f"LEFT JOIN ({PLAYLIST_DIMENSION}) p ON b.nk_playlist_id = p.nk_playlist_id GROUP BY ALL"
)
CHANNEL_OVERLAP_CUSTOMERS = (
    "SELECT segment, count(*) AS customers, CAST(coalesce(sum(web_rev), 0) AS DECIMAL(38,2)) AS web_revenue, "
    "CAST(coalesce(sum(store_rev), 0) AS DECIMAL(38,2)) AS store_revenue FROM (SELECT tk_customer, "
    "CASE WHEN bool_or(canal_vente = 'web') AND bool_or(canal_vente = 'magasin') THEN 'both' "
    "WHEN bool_or(canal_vente = 'web') THEN 'web_only' ELSE 'store_only' END AS segment, "
    "sum(AMOUNT) FILTER (WHERE canal_vente = 'web') AS web_rev, "
    f"sum(AMOUNT) FILTER (WHERE canal_vente = 'magasin') AS store_rev FROM {_TWO_CHANNEL} GROUP BY tk_customer) "
    "GROUP BY segment"
)

# -- row-level jobs ---------------------------------------------------------

INVOICE_LINES_AS_STORED = "SELECT * FROM invoice_line"
SALES_EXTRACT = (
    "SELECT l.track_id AS nk_track_id, i.customer_id AS nk_customer_id, i.invoice_date AS InvoiceDate, "
    "i.invoice_id AS nk_invoice_id, l.invoice_line_id AS nk_invoice_line_id, i.billing_address AS BillingAddress, "
    "i.billing_city AS BillingCity, i.billing_country AS BillingCountry, i.billing_postal_code AS BillingPostalCode, "
    "l.unit_price AS UNIT_PRICE, l.unit_price * l.quantity AS AMOUNT, l.quantity AS QUANTITY, l.source_system "
    "FROM invoice_line l JOIN invoice i ON l.source_system = i.source_system AND l.invoice_id = i.invoice_id"
)
PLAYLISTS_RENAMED = "SELECT playlist_id AS nk_playlist_id, name AS Name, date_integration FROM playlist"
ALBUMS_WITH_NAME_COPY = "SELECT album_id, title, artist_id, title AS album_name FROM album"
LINES_WITH_CHANNEL = (
    "SELECT *, CASE source_system WHEN 'web' THEN 'web' WHEN 'store' THEN 'magasin' END AS canal_vente FROM invoice_line"
)
ROWS_WITH_RUN_STAMP = (
    "SELECT 'genre' AS table_name, genre_id AS id, name, TIMESTAMP '2024-10-16 02:00:00' AS date_integration FROM genre "
    "UNION ALL SELECT 'media_type', media_type_id, name, TIMESTAMP '2024-10-16 02:00:00' FROM media_type "
    "UNION ALL SELECT 'playlist', playlist_id, name, TIMESTAMP '2024-10-16 02:00:00' FROM playlist"
)
NEW_STORE_LINE_IDS = (
    "SELECT DISTINCT invoice_line_id FROM invoice_line WHERE source_system = 'store' "
    "AND date_integration = (SELECT max(date_integration) FROM invoice_line) AND invoice_line_id NOT IN "
    "(SELECT invoice_line_id FROM invoice_line WHERE source_system = 'store' "
    "AND date_integration < (SELECT max(date_integration) FROM invoice_line))"
)
DISTINCT_WEB_INVOICE_DATES = (
    "SELECT invoice_date, count(*) AS rows FROM invoice WHERE source_system = 'web' AND invoice_date IS NOT NULL GROUP BY 1"
)
EARLIEST_TIMESTAMP_PER_DAY = (
    "SELECT InvoiceDate AS invoice_date, first_ts, CAST(hour(first_ts) AS INT) AS first_hour FROM "
    + _date_rows("TRUE")
)
LATEST_INVOICE_LINES = f"SELECT * FROM {latest('invoice_line', 'source_system, invoice_line_id')}"
LATEST_CUSTOMERS = f"SELECT * FROM {latest('buyer', 'customer_id')}"
LINE_KEYS_AFTER_1000 = (
    "SELECT source_system, invoice_line_id, 1000 + row_number() OVER (ORDER BY source_system, invoice_line_id) AS sk "
    "FROM (SELECT DISTINCT source_system, invoice_line_id FROM invoice_line)"
)
INVOICE_DATE_PARTS = (
    "SELECT source_system, invoice_id, ts AS invoice_ts, CAST(ts AS DATE) AS invoice_day_date, CAST(day(ts) AS INT) AS day, "
    "CAST(month(ts) AS INT) AS month, CAST(year(ts) AS INT) AS year, CAST(hour(ts) AS INT) AS hour, dayname(ts) AS weekday "
    f"FROM (SELECT *, {parse_ts('invoice_date')} AS ts FROM invoice) WHERE ts IS NOT NULL"
)
PARSED_INVOICE_DATES = (
    "SELECT source_system, invoice_id, date_integration, invoice_date, ts AS invoice_ts, "
    "CASE WHEN ts IS NOT NULL THEN 'ok' WHEN invoice_date IS NULL OR trim(invoice_date) = '' THEN 'null' ELSE 'bad' END "
    f"AS status FROM (SELECT *, {parse_ts('invoice_date')} AS ts FROM invoice)"
)
LINES_CAST_TO_DECLARED_TYPES = (
    "SELECT source_system, TRY_CAST(invoice_line_id AS INT) AS invoice_line_id, TRY_CAST(invoice_id AS INT) AS invoice_id, "
    "TRY_CAST(track_id AS INT) AS track_id, unit_price, quantity, date_integration, "
    "(invoice_line_id IS NULL OR TRY_CAST(invoice_line_id AS INT) IS NOT NULL) AND "
    "(invoice_id IS NULL OR TRY_CAST(invoice_id AS INT) IS NOT NULL) AND "
    "(track_id IS NULL OR TRY_CAST(track_id AS INT) IS NOT NULL) AS fits FROM invoice_line"
)
LINE_AMOUNTS = (
    "SELECT source_system, invoice_line_id, unit_price, quantity, CAST(unit_price * quantity AS DECIMAL(10,2)) AS amount "
    f"FROM {latest('invoice_line', 'source_system, invoice_line_id')}"
)
LINES_WITH_INVOICES = (
    "SELECT l.source_system, l.invoice_line_id, l.invoice_id, l.track_id, l.unit_price, l.quantity, i.customer_id, "
    f"i.invoice_date FROM {latest('invoice_line', 'source_system, invoice_line_id')} l "
    f"JOIN {latest('invoice', 'source_system, invoice_id')} i ON l.source_system = i.source_system "
    "AND l.invoice_id = i.invoice_id"
)
TRACKS_IN_PLAYLISTS = "SELECT * FROM track WHERE track_id IN (SELECT track_id FROM playlist_track)"
WEEKDAY_HOUR_PROFILE = (
    "SELECT source_system, dayname(ts) AS weekday, CAST(hour(ts) AS INT) AS hour, count(DISTINCT invoice_id) AS invoices, "
    "count(*) AS lines, CAST(sum(unit_price * quantity) AS DECIMAL(38,2)) AS revenue FROM (SELECT l.*, "
    f"{parse_ts('i.invoice_date')} AS ts FROM {latest('invoice_line', 'source_system, invoice_line_id')} l "
    f"JOIN {latest('invoice', 'source_system, invoice_id')} i ON l.source_system = i.source_system "
    "AND l.invoice_id = i.invoice_id) WHERE ts IS NOT NULL GROUP BY ALL"
)

# -- quality jobs -------------------------------------------------------------

_LINE_FATES = (
    "(SELECT l.source_system, l.invoice_line_id, l.invoice_id, l.track_id, i.customer_id, CASE "
    "WHEN i.invoice_id IS NULL THEN 'no_invoice' "
    f"WHEN {parse_ts('i.invoice_date')} IS NULL THEN 'bad_date' "
    "WHEN l.track_id NOT IN (SELECT track_id FROM track) THEN 'no_track' "
    "WHEN i.customer_id IS NULL OR i.customer_id NOT IN (SELECT customer_id FROM buyer) THEN 'no_customer' END AS reason "
    f"FROM {latest('invoice_line', 'source_system, invoice_line_id')} l "
    f"LEFT JOIN {latest('invoice', 'source_system, invoice_id')} i ON l.source_system = i.source_system "
    "AND l.invoice_id = i.invoice_id)"
)
ORPHAN_LINES = f"SELECT * FROM {_LINE_FATES} WHERE reason IS NOT NULL"
ORPHAN_RECONCILIATION = (
    "SELECT c.source_system, count(f.invoice_line_id) AS lines, count(*) FILTER (WHERE reason = 'no_invoice') AS no_invoice, "
    "count(*) FILTER (WHERE reason = 'bad_date') AS bad_date, count(*) FILTER (WHERE reason = 'no_track') AS no_track, "
    "count(*) FILTER (WHERE reason = 'no_customer') AS no_customer, "
    "count(f.invoice_line_id) FILTER (WHERE reason IS NULL) AS loaded "
    f"FROM (VALUES ('web'), ('store')) c(source_system) LEFT JOIN {_LINE_FATES} f USING (source_system) GROUP BY 1"
)

def earliest(table: str, keys: str, where: str = "TRUE") -> str:
    """Earliest row per key (smallest stamp) of a table, as a subquery."""
    return latest(table, keys, where).replace("DESC NULLS LAST", "ASC NULLS LAST")


DAILY_REVENUE = (
    "SELECT l.source_system, CAST(" + parse_ts("i.invoice_date") + " AS DATE) AS sale_date, count(*) AS lines, "
    "CAST(sum(l.quantity) AS BIGINT) AS quantity, CAST(sum(l.unit_price * l.quantity) AS DECIMAL(38,2)) AS revenue "
    f"FROM {latest('invoice_line', 'source_system, invoice_line_id')} l "
    f"JOIN {latest('invoice', 'source_system, invoice_id')} i ON l.source_system = i.source_system "
    "AND l.invoice_id = i.invoice_id WHERE " + parse_ts("i.invoice_date") + " IS NOT NULL GROUP BY ALL"
)
FIRST_ARRIVAL_STORE_SALES = (
    "SELECT l.invoice_line_id AS nk_invoice_line_id, l.invoice_id AS nk_invoice_id, l.track_id AS nk_track_id, "
    "i.customer_id AS nk_customer_id, CAST(" + parse_ts("i.invoice_date") + " AS DATE) AS date_, l.quantity AS QUANTITY, "
    "CAST(l.unit_price * l.quantity AS DECIMAL(10,2)) AS AMOUNT, 'magasin' AS canal_vente "
    f"FROM {earliest('invoice_line', 'invoice_line_id', "source_system = 'store'")} l "
    f"JOIN {earliest('invoice', 'invoice_id', "source_system = 'store'")} i "
    "ON l.invoice_id = i.invoice_id WHERE " + parse_ts("i.invoice_date") + " IS NOT NULL AND l.quantity IS NOT NULL "
    "AND l.track_id IN (SELECT track_id FROM track) AND i.customer_id IN (SELECT customer_id FROM buyer)"
)
GOOD_INVOICE_LINES = (
    "SELECT * FROM invoice_line WHERE track_id IS NOT NULL AND unit_price IS NOT NULL AND quantity IS NOT NULL "
    "AND quantity >= 1 AND unit_price >= 0"
)
STORE_STAGING_VIOLATIONS = (
    "WITH inv AS (SELECT DISTINCT * FROM invoice WHERE source_system = 'store'), "
    "ln AS (SELECT DISTINCT * FROM invoice_line WHERE source_system = 'store'), v AS ("
    "SELECT 'invoice' AS table_name, 'duplicate_key' AS rule, invoice_id AS id, count(*) AS violations FROM inv "
    "GROUP BY invoice_id HAVING count(*) >= 2 "
    "UNION ALL SELECT 'invoice', 'not_null:customer_id', invoice_id, count(*) FROM inv WHERE customer_id IS NULL GROUP BY 3 "
    "UNION ALL SELECT 'invoice', 'not_null:invoice_date', invoice_id, count(*) FROM inv WHERE invoice_date IS NULL GROUP BY 3 "
    "UNION ALL SELECT 'invoice', 'not_null:total', invoice_id, count(*) FROM inv WHERE total IS NULL GROUP BY 3 "
    "UNION ALL SELECT 'invoice', 'bad_date', invoice_id, count(*) FROM inv WHERE invoice_date IS NOT NULL AND "
    + parse_ts("invoice_date") + " IS NULL GROUP BY 3 "
    "UNION ALL SELECT 'invoice', 'too_long:billing_address', invoice_id, count(*) FROM inv WHERE length(billing_address) > 70 GROUP BY 3 "
    "UNION ALL SELECT 'invoice', 'too_long:billing_city', invoice_id, count(*) FROM inv WHERE length(billing_city) > 40 GROUP BY 3 "
    "UNION ALL SELECT 'invoice', 'too_long:billing_state', invoice_id, count(*) FROM inv WHERE length(billing_state) > 40 GROUP BY 3 "
    "UNION ALL SELECT 'invoice', 'too_long:billing_country', invoice_id, count(*) FROM inv WHERE length(billing_country) > 40 GROUP BY 3 "
    "UNION ALL SELECT 'invoice', 'too_long:billing_postal_code', invoice_id, count(*) FROM inv WHERE length(billing_postal_code) > 10 GROUP BY 3 "
    "UNION ALL SELECT 'invoice_line', 'duplicate_key', invoice_line_id, count(*) FROM ln GROUP BY 3 HAVING count(*) >= 2 "
    "UNION ALL SELECT 'invoice_line', 'not_null:track_id', invoice_line_id, count(*) FROM ln WHERE track_id IS NULL GROUP BY 3 "
    "UNION ALL SELECT 'invoice_line', 'not_null:unit_price', invoice_line_id, count(*) FROM ln WHERE unit_price IS NULL GROUP BY 3 "
    "UNION ALL SELECT 'invoice_line', 'not_null:quantity', invoice_line_id, count(*) FROM ln WHERE quantity IS NULL GROUP BY 3) "
    "SELECT * FROM v"
)


# -- type-2 merge steps: the first load from loads before the last, then the last load ----------

def flat_tracks(tracks: str, lookup_where: str = "TRUE") -> str:
    """Track rows flattened with the latest album, artist, genre and media type rows."""
    return (
        f"(SELECT t.track_id, t.album_id, al.artist_id, t.media_type_id, t.genre_id, t.name AS track_name, "
        f"al.title AS album_title, ar.name AS artist_name, m.name AS media_type_name, g.name AS genre_name, "
        f"t.unit_price, t.bytes, t.milliseconds, t.composer "
        f"FROM {tracks} t LEFT JOIN {latest('album', 'album_id', lookup_where)} al ON t.album_id = al.album_id "
        f"LEFT JOIN {latest('artist', 'artist_id', lookup_where)} ar ON al.artist_id = ar.artist_id "
        f"LEFT JOIN {latest('genre', 'genre_id', lookup_where)} g ON t.genre_id = g.genre_id "
        f"LEFT JOIN {latest('media_type', 'media_type_id', lookup_where)} m ON t.media_type_id = m.media_type_id)"
    )


def track_versions(flat: str, key_expr: str, start: str) -> str:
    return (
        f"SELECT {key_expr} AS tk_track, track_id AS nk_track_id, album_id AS nk_album_id, "
        "artist_id AS nk_artist_id, media_type_id AS nk_mediatype_id, genre_id AS nk_genre_id, track_name AS TRACK_Name, "
        "album_title AS ALBUM_TITLE, artist_name AS ARTIST_NAME, media_type_name AS MEDIATYPE_NAME, "
        "genre_name AS GENRE_NAME, unit_price AS TRACK_UNITPRICE, bytes AS TRACK_BYTES, milliseconds AS TRACK_MILLISECONDS, "
        f"composer AS Composer, album_title AS ALBUM_NAME, DATE '{start}' AS start_date, DATE '2099-12-31' AS end_date, "
        f"1 AS is_active FROM {flat}"
    )


_LAST_TRACK_STAMP = "(SELECT max(date_integration) FROM track)"
_PRIOR = f"({track_versions(flat_tracks(latest('track', 'track_id', f'date_integration < {_LAST_TRACK_STAMP}')), 'row_number() OVER (ORDER BY track_id)', '2024-10-16')})"
_SNAPSHOT = f"(SELECT DISTINCT * FROM track WHERE date_integration = {_LAST_TRACK_STAMP})"
_COMPARED = (
    "(SELECT s.track_id, s.unit_price, s.name, p.tk_track AS tk_track_dwh, p.TRACK_UNITPRICE AS unit_price_dwh, "
    "p.TRACK_Name AS name_dwh, CASE WHEN p.tk_track IS NULL THEN 'new' "
    "WHEN s.unit_price IS DISTINCT FROM p.TRACK_UNITPRICE THEN 'changed' ELSE 'unchanged' END AS status "
    f"FROM {_SNAPSHOT} s LEFT JOIN {_PRIOR} p ON s.track_id = p.nk_track_id)"
)
SNAPSHOT_COMPARED_TO_ACTIVE = f"SELECT * FROM {_COMPARED}"
SNAPSHOT_SPLIT_BY_MATCH = (
    f"SELECT track_id, unit_price, tk_track_dwh AS tk_track, tk_track_dwh IS NOT NULL AS matched FROM {_COMPARED}"
)
REPRICED_SNAPSHOT_TRACKS = (
    "SELECT track_id, tk_track_dwh AS tk_track, unit_price_dwh AS old_price, unit_price AS new_price "
    f"FROM {_COMPARED} WHERE status = 'changed'"
)
NEW_AND_CHANGED_TRACKS = f"SELECT track_id, unit_price, status FROM {_COMPARED} WHERE status IN ('new', 'changed')"
TRACK_STATUS_COUNTS = (
    "SELECT st.status, coalesce(c.tracks, 0) AS tracks FROM (VALUES ('new'), ('changed'), ('unchanged'), ('absent')) "
    f"st(status) LEFT JOIN (SELECT status, count(*) AS tracks FROM {_COMPARED} GROUP BY 1 UNION ALL "
    f"SELECT 'absent', count(*) FROM {_PRIOR} WHERE nk_track_id NOT IN (SELECT track_id FROM {_SNAPSHOT})) c "
    "USING (status)"
)
PRIOR_VERSIONS_AFTER_EXPIRY = (
    "SELECT * REPLACE (CASE WHEN tk_track IN (SELECT tk_track_dwh FROM " + _COMPARED + " WHERE status = 'changed') "
    "THEN DATE '2024-10-17' ELSE end_date END AS end_date, CASE WHEN tk_track IN (SELECT tk_track_dwh FROM "
    + _COMPARED + f" WHERE status = 'changed') THEN 0 ELSE is_active END AS is_active) FROM {_PRIOR}"
)
_INCOMING = (
    f"(SELECT s.*, c.status FROM {_SNAPSHOT} s JOIN {_COMPARED} c ON s.track_id = c.track_id "
    "WHERE c.status IN ('new', 'changed'))"
)
INSERTED_TRACK_VERSIONS = track_versions(
    f"(SELECT f.*, i.status FROM {flat_tracks(_INCOMING)} f JOIN {_INCOMING} i USING (track_id))",
    f"(SELECT count(*) FROM {_PRIOR}) + row_number() OVER (ORDER BY status = 'changed', track_id)",
    "2024-10-17",
)
_FIRST_TRACK_STAMP = "(SELECT min(date_integration) FROM track)"
FIRST_LOAD_TRACK_VERSIONS = track_versions(
    flat_tracks(f"(SELECT DISTINCT * FROM track WHERE date_integration = {_FIRST_TRACK_STAMP})",
                f"date_integration <= {_FIRST_TRACK_STAMP}"),
    "row_number() OVER (ORDER BY track_id)",
    "2024-01-15",
)


def _row_counts(table: str, keys: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, a.date_integration, a.rows, b.distinct_rows, b.distinct_keys FROM "
        f"(SELECT date_integration, count(*) AS rows FROM {table} GROUP BY 1) a JOIN "
        f"(SELECT date_integration, count(*) AS distinct_rows, count(DISTINCT row({keys})) AS distinct_keys "
        f"FROM (SELECT DISTINCT * FROM {table}) GROUP BY 1) b ON a.date_integration IS NOT DISTINCT FROM b.date_integration"
    )


def _duplicates(table: str, keys: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows, "
        f"(SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS exact_repeats, "
        f"(SELECT count(*) FROM (SELECT {keys} FROM (SELECT DISTINCT * FROM {table}) GROUP BY ALL "
        f"HAVING count(DISTINCT date_integration) >= 2)) AS keys_repeated, "
        f"(SELECT count(*) FROM (SELECT {keys}, date_integration FROM (SELECT DISTINCT * FROM {table}) GROUP BY ALL "
        f"HAVING count(*) >= 2)) AS conflicting"
    )


# Key columns of the source tables, as in the load reports.
_TABLE_KEYS = {
    "genre": "genre_id",
    "media_type": "media_type_id",
    "employee": "employee_id",
    "artist": "artist_id",
    "album": "album_id",
    "track": "track_id",
    "buyer": "customer_id",
    "playlist": "playlist_id",
    "playlist_track": "playlist_id, track_id",
    "invoice": "source_system, invoice_id",
    "invoice_line": "source_system, invoice_line_id",
}
LOAD_ROW_COUNTS = " UNION ALL ".join(_row_counts(t, k) for t, k in _TABLE_KEYS.items())
DUPLICATE_ROWS = " UNION ALL ".join(_duplicates(t, k) for t, k in _TABLE_KEYS.items())


# Non-stamp columns of the catalog logs, compared load by load.
_LOG_VALUES = {
    "track": ("track_id", "name, album_id, media_type_id, genre_id, composer, milliseconds, bytes, unit_price"),
    "artist": ("artist_id", "name"),
    "album": ("album_id", "title, artist_id"),
    "buyer": (
        "customer_id",
        "first_name, last_name, company, address, city, state, country, postal_code, phone, fax, email, support_rep_id",
    ),
    "playlist": ("playlist_id", "name"),
}


def _changes(table: str) -> str:
    key, values = _LOG_VALUES[table]
    gone = (
        f"(SELECT f.to_stamp AS date_integration, count(*) AS gone FROM marked m JOIN following f "
        f"ON m.date_integration = f.from_stamp WHERE f.to_stamp IS NOT NULL AND "
        f"(m.next_stamp IS NULL OR m.next_stamp <> f.to_stamp) GROUP BY 1)"
        if table == "track"
        else "(SELECT NULL::TIMESTAMP AS date_integration, 0 AS gone WHERE FALSE)"
    )
    return (
        f"(WITH d AS (SELECT DISTINCT * FROM {table}), marked AS (SELECT {key}, date_integration, "
        f"lag(date_integration) OVER w AS prev_stamp, lead(date_integration) OVER w AS next_stamp, "
        f"lag(row({values})) OVER w AS prev, row({values}) AS now FROM d WINDOW w AS (PARTITION BY {key} "
        f"ORDER BY date_integration)), stamps AS (SELECT DISTINCT date_integration FROM d), "
        f"following AS (SELECT date_integration AS from_stamp, lead(date_integration) OVER (ORDER BY date_integration) "
        f"AS to_stamp FROM stamps), counts AS (SELECT date_integration, count(*) FILTER (WHERE prev_stamp IS NULL) AS new, "
        f"count(*) FILTER (WHERE prev_stamp IS NOT NULL AND prev IS DISTINCT FROM now) AS changed, "
        f"count(*) FILTER (WHERE prev_stamp IS NOT NULL AND prev IS NOT DISTINCT FROM now) AS same FROM marked GROUP BY 1) "
        f"SELECT '{table}' AS table_name, s.date_integration, coalesce(c.new, 0) AS new, coalesce(c.changed, 0) AS changed, "
        f"coalesce(c.same, 0) AS same, coalesce(g.gone, 0) AS gone FROM stamps s LEFT JOIN counts c USING (date_integration) "
        f"LEFT JOIN {gone} g USING (date_integration))"
    )


SNAPSHOT_CHANGES = " UNION ALL ".join(f"SELECT * FROM {_changes(t)}" for t in _LOG_VALUES)

LATE_ARRIVALS = (
    "WITH st AS (SELECT date_integration AS s, row_number() OVER (ORDER BY date_integration) AS n FROM "
    "(SELECT DISTINCT date_integration FROM invoice WHERE date_integration IS NOT NULL)), "
    "inv AS (SELECT DISTINCT * FROM invoice), "
    f"ie AS (SELECT inv.*, {parse_ts('invoice_date')} AS ts FROM inv), "
    "ix AS (SELECT ie.*, CASE WHEN ts IS NULL THEN NULL ELSE coalesce((SELECT min(n) FROM st WHERE st.s > ie.ts), "
    "(SELECT max(n) FROM st)) END AS expected, (SELECT n FROM st WHERE st.s = ie.date_integration) AS loaded FROM ie), "
    "earliest AS (SELECT source_system, invoice_id, expected FROM (SELECT *, row_number() OVER (PARTITION BY "
    "source_system, invoice_id ORDER BY date_integration NULLS LAST, expected IS NULL) AS rn FROM ix) WHERE rn = 1), "
    "late AS (SELECT 'invoice' AS table_name, source_system, loaded - expected AS loads_late FROM ix "
    "WHERE expected IS NOT NULL UNION ALL SELECT 'invoice_line', l.source_system, "
    "(SELECT n FROM st WHERE st.s = l.date_integration) - e.expected FROM (SELECT DISTINCT * FROM invoice_line) l "
    "JOIN earliest e ON l.source_system = e.source_system AND l.invoice_id = e.invoice_id WHERE e.expected IS NOT NULL) "
    "SELECT table_name, source_system, CAST(loads_late AS INT) AS loads_late, count(*) AS rows FROM late GROUP BY ALL"
)


def _image_count(table: str, keys: str) -> str:
    if table == "track":
        rows = "(SELECT DISTINCT * FROM track WHERE date_integration = (SELECT max(date_integration) FROM track))"
        return f"SELECT 'track' AS table_name, count(*) AS n FROM {rows}"
    where = "source_system = 'web'" if table in ("invoice", "invoice_line") else "TRUE"
    return f"SELECT '{table}' AS table_name, count(DISTINCT row({keys})) AS n FROM {table} WHERE {where}"


_IMAGE_COUNTS = " UNION ALL ".join(_image_count(t, k) for t, k in _TABLE_KEYS.items())
STAGED_WEB_IMAGE_COUNTS = f"SELECT table_name, n AS rows_staged FROM ({_IMAGE_COUNTS})"
APPENDED_SNAPSHOT_COUNTS = (
    f"SELECT table_name, n AS rows_appended, TIMESTAMP '2024-10-16 02:00:00' AS date_integration FROM ({_IMAGE_COUNTS})"
)
TRACK_LOG_BY_KEY_AND_STAMP = "SELECT track_id, date_integration, unit_price FROM track ORDER BY track_id, date_integration"
_STORE_INVOICES = latest("invoice", "invoice_id", "source_system = 'store'")
STAGED_STORE_INVOICES = (
    f"SELECT invoice_id, customer_id, {parse_ts('invoice_date')} AS invoice_date, billing_address, billing_city, "
    f"billing_state, billing_country, billing_postal_code, total FROM {_STORE_INVOICES} WHERE customer_id IS NOT NULL "
    f"AND {parse_ts('invoice_date')} IS NOT NULL AND total IS NOT NULL AND coalesce(length(billing_address), 0) <= 70 "
    "AND coalesce(length(billing_city), 0) <= 40 AND coalesce(length(billing_state), 0) <= 40 "
    "AND coalesce(length(billing_country), 0) <= 40 AND coalesce(length(billing_postal_code), 0) <= 10"
)
RELOADED_STORE_LINES = (
    "SELECT invoice_line_id, invoice_id, track_id, unit_price, quantity, TIMESTAMP '2024-10-16 02:00:00' AS date_integration "
    f"FROM {latest('invoice_line', 'invoice_line_id', "source_system = 'store'")} "
    "WHERE track_id IS NOT NULL AND unit_price IS NOT NULL AND quantity IS NOT NULL"
)


# The full build: web facts as in the refresh; store facts only from staged rows,
# that is store lines and invoices that pass the staging rules.
_STAGED_STORE_LINES = (
    f"(SELECT * FROM {latest('invoice_line', 'invoice_line_id', "source_system = 'store'")} "
    "WHERE track_id IS NOT NULL AND unit_price IS NOT NULL AND quantity IS NOT NULL)"
)
_STAGED_STORE_HEADS = f"({STAGED_STORE_INVOICES})"
_FULL_BUILD_STORE = (
    f"(SELECT (SELECT count(*) FROM {_WEB}) + row_number() OVER (ORDER BY nk_invoice_line_id) AS tk_sales, * FROM ("
    "SELECT tk.tk_track, ck.tk_customer, CAST(i.invoice_date AS DATE) AS date_, l.invoice_id AS nk_invoice_id, "
    "l.invoice_line_id AS nk_invoice_line_id, i.billing_address AS BillingAddress, i.billing_city AS BillingCity, "
    "i.billing_country AS BillingCountry, i.billing_postal_code AS BillingPostalCode, "
    "CAST(NULL AS DECIMAL(10,2)) AS UNIT_PRICE, CAST(l.unit_price * l.quantity AS DECIMAL(10,2)) AS AMOUNT, "
    f"l.quantity AS QUANTITY, 'magasin' AS canal_vente FROM {_STAGED_STORE_LINES} l JOIN {_STAGED_STORE_HEADS} i "
    f"ON l.invoice_id = i.invoice_id JOIN {_TRACK_KEYS} tk ON l.track_id = tk.track_id "
    f"JOIN {_CUSTOMER_KEYS} ck ON i.customer_id = ck.customer_id))"
)
FULL_BUILD_SALES_FACTS = f"SELECT * FROM {_WEB} UNION ALL SELECT * FROM {_FULL_BUILD_STORE}"

ORACLES = {
    "fact_sales_web_load": WEB_SALES_FACTS,
    "warehouse_refresh": WEB_SALES_FACTS,
    "refresh_after_repeat_snapshot": WEB_SALES_FACTS,
    "fact_sales_store_increment": STORE_SALES_FACTS,
    "warehouse_integrate_store": TWO_CHANNEL_SALES_FACTS,
    "store_orphan_queue": STORE_LINES_THAT_WAITED,
    "dim_track_scd2_load": FIRST_TRACK_DIMENSION,
    "dim_customer_load": CUSTOMER_DIMENSION,
    "dim_date_load": WEB_DATE_DIMENSION,
    "dim_date_store_increment": DATE_DIMENSION_WITH_STORE_DATES,
    "dim_playlist_load": PLAYLIST_DIMENSION,
    "bridge_playlist_track_load": PLAYLIST_TRACK_BRIDGE,
    "denormalize_tracks": DENORMALIZED_TRACKS,
    "denormalize_customers": DENORMALIZED_CUSTOMERS,
    "scan_table": INVOICE_LINES_AS_STORED,
    "scan_sales_query": SALES_EXTRACT,
    "project_rename": PLAYLISTS_RENAMED,
    "copy_drop_columns": ALBUMS_WITH_NAME_COPY,
    "tag_channel": LINES_WITH_CHANNEL,
    "audit_stamp": ROWS_WITH_RUN_STAMP,
    "anti_join_new_dates": STORE_DATES_MISSING_FROM_WEB,
    "store_line_delta": NEW_STORE_LINE_IDS,
    "distinct_invoice_timestamps": DISTINCT_WEB_INVOICE_DATES,
    "earliest_timestamp_per_day": EARLIEST_TIMESTAMP_PER_DAY,
    "last_line_per_id": LATEST_INVOICE_LINES,
    "latest_row_per_key": LATEST_CUSTOMERS,
    "assign_surrogate_keys": LINE_KEYS_AFTER_1000,
    "invoice_date_parts": INVOICE_DATE_PARTS,
    "parse_invoice_dates": PARSED_INVOICE_DATES,
    "cast_to_schema": LINES_CAST_TO_DECLARED_TYPES,
    "line_amounts": LINE_AMOUNTS,
    "join_lines_to_invoices": LINES_WITH_INVOICES,
    "filter_tracks_in_set": TRACKS_IN_PLAYLISTS,
    "weekday_hour_profile": WEEKDAY_HOUR_PROFILE,
    "orphan_lines_report": ORPHAN_LINES,
    "orphan_reconciliation": ORPHAN_RECONCILIATION,
    "daily_revenue_stream": DAILY_REVENUE,
    "fact_sales_store_stream": FIRST_ARRIVAL_STORE_SALES,
    "invoice_line_stream_validation": GOOD_INVOICE_LINES,
    "store_staging_validation": STORE_STAGING_VIOLATIONS,
    "compare_snapshot_to_active": SNAPSHOT_COMPARED_TO_ACTIVE,
    "split_matched_unmatched": SNAPSHOT_SPLIT_BY_MATCH,
    "filter_changed_prices": REPRICED_SNAPSHOT_TRACKS,
    "union_new_and_changed": NEW_AND_CHANGED_TRACKS,
    "scd2_classify_changes": TRACK_STATUS_COUNTS,
    "scd2_expire_versions": PRIOR_VERSIONS_AFTER_EXPIRY,
    "scd2_insert_versions": INSERTED_TRACK_VERSIONS,
    "scd2_initial_load": FIRST_LOAD_TRACK_VERSIONS,
    "load_row_counts": LOAD_ROW_COUNTS,
    "duplicate_rows_report": DUPLICATE_ROWS,
    "snapshot_change_summary": SNAPSHOT_CHANGES,
    "late_arrival_report": LATE_ARRIVALS,
    "stage_web_sources": STAGED_WEB_IMAGE_COUNTS,
    "ods_append_snapshot": APPENDED_SNAPSHOT_COUNTS,
    "sort_by_key_stamp": TRACK_LOG_BY_KEY_AND_STAMP,
    "stage_store_sources": STAGED_STORE_INVOICES,
    "ods_reload_store_snapshot": RELOADED_STORE_LINES,
    "warehouse_full_build": FULL_BUILD_SALES_FACTS,
}
