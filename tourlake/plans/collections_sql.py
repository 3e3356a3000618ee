"""SQL text of the two collections, for checking the Spark jobs against another engine.

The statements are written for DuckDB over views named like the raw tables
(``tour_docs``, ``tourist_docs``, ...).  Each job module builds its own check
query on top of these common table expressions.
"""

# Current tourists: valid rows (tour_date null or a real yyyy-MM-dd date), the
# greatest (loaded_at, src_file) per tourist_id, tour_date as a date.
def current_tourists_sql(loaded_by: str | None = None) -> str:
    """The ``current_tourists`` CTE, optionally over rows loaded by a UTC timestamp."""
    cutoff = f"loaded_at <= TIMESTAMPTZ '{loaded_by}+00' AND " if loaded_by else ""
    return _CURRENT_TOURISTS.replace("WHERE (", f"WHERE {cutoff}(")


_CURRENT_TOURISTS = r"""
current_tourists AS (
  SELECT tourist_id, tourist_name, CAST(tour_date AS DATE) AS tour_date, tour_id,
         country, visa_info, review
  FROM (
    SELECT *, row_number() OVER (PARTITION BY tourist_id ORDER BY loaded_at DESC, src_file DESC) AS rn
    FROM tourist_docs
    WHERE (tour_date IS NULL
       OR (regexp_full_match(tour_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           AND try_strptime(tour_date, '%Y-%m-%d') IS NOT NULL))
  ) WHERE rn = 1
)"""

CURRENT_TOURISTS_SQL = current_tourists_sql()

# Current tours: valid rows (price null or plain decimal text), the greatest
# (loaded_at, src_file) per tour_id, price as a double.
CURRENT_TOURS_SQL = r"""
current_tours AS (
  SELECT tour_id, name, country, description, CAST(price AS DOUBLE) AS price, services
  FROM (
    SELECT *, row_number() OVER (PARTITION BY tour_id ORDER BY loaded_at DESC, src_file DESC) AS rn
    FROM tour_docs
    WHERE price IS NULL OR regexp_full_match(price, '-?[0-9]+(\.[0-9]+)?')
  ) WHERE rn = 1
)"""

BOTH_COLLECTIONS_SQL = CURRENT_TOURISTS_SQL + "," + CURRENT_TOURS_SQL
