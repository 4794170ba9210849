"""The server's request log as typed commands.

Each logged request carries a method, a path with ids in it and a JSON body
as received. Bodies are parsed once into Spark's binary ``variant`` type, which
keeps what a write needs to know: whether a field is absent, present but JSON
``null``, or present with a value of some JSON type. Everything stays in JVM
expressions, so parsing is vectorized and needs no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopspark.session import scratch_path
from shopspark.sources.tables import ShopTables

_UUID = "[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}"
# A path segment that is an id: all digits, or a UUID.
_ID_TEXT = f"(?:[0-9]+|{_UUID})"
_ID_SEGMENT = f"(?<=/){_ID_TEXT}(?=/|$)"

PAYLOAD = "payload"
COMMAND = "command"  # folder of a stored command log


def route_of(method: Column, path: Column) -> Column:
    """'METHOD /path' with every numeric or UUID segment replaced by ':id'."""
    return F.concat_ws(" ", method, F.regexp_replace(path, _ID_SEGMENT, ":id"))


def parse_requests(api_requests: DataFrame) -> DataFrame:
    """Add route, target, set_fields, reason and the parsed ``payload``.

    ``set_fields`` lists the body's top-level keys (keys with null values
    included) in ascending order; ``reason`` is 'malformed' when a body is
    present but is not a JSON object. A log that is parsed already stays as it is.
    """
    if PAYLOAD in api_requests.columns:
        return api_requests
    payload = F.try_parse_json("body")
    is_object = F.coalesce(F.schema_of_variant(payload).startswith("OBJECT"), F.lit(False))
    keys = F.array_sort(F.array_distinct(F.json_object_keys("body")))
    return (api_requests
            .withColumn("route", route_of(F.col("method"), F.col("path")))
            .withColumn("target", F.nullif(F.regexp_extract("path", f"/({_ID_TEXT})(?=/|$)", 1),
                                           F.lit("")))
            .withColumn(PAYLOAD, F.when(is_object, payload))
            .withColumn("set_fields", F.when(is_object, keys)
                        .otherwise(F.array().cast("array<string>")))
            .withColumn("reason", F.when(F.col("body").isNotNull() & ~is_object,
                                         F.lit("malformed"))))


def read_request_log(t: ShopTables) -> DataFrame:
    """The typed command table of every logged request, one row per request."""
    return (parse_requests(t.api_requests)
            .select("seq", "ts", "actor_id", "actor_role", "route", "target",
                    "set_fields", "reason"))


def route_requests(t: ShopTables, route: str) -> DataFrame:
    """Parsed requests of one route, e.g. 'PATCH /api/cart/:id'.

    The method filter reaches the Parquet scan; the route test runs on the
    few remaining rows. Of a stored command log only the route's folder is read.
    """
    if COMMAND in t.api_requests.columns:
        return t.api_requests.filter((F.col(COMMAND) == route_table_name(route)) & (F.col("route") == route))
    method, _ = route.split(" ", 1)
    reqs = t.api_requests.filter(F.col("method") == method)
    return parse_requests(reqs).filter(F.col("route") == route)


def of_routes(requests: DataFrame, *routes: str) -> DataFrame:
    """``requests``, of which a stored command log reads only the folders of ``routes``."""
    if COMMAND not in requests.columns:
        return requests
    return requests.filter(F.col(COMMAND).isin(*map(route_table_name, routes)))


# Accessors over the parsed body. All return NULL when the body is not an object.

def field(name: str) -> Column:
    """The raw JSON value of a top-level field as a variant (NULL when absent)."""
    return F.variant_get(F.col(PAYLOAD), f"$.{name}", "variant")


def has(name: str) -> Column:
    """True when the body has the key, even with a null value."""
    return F.array_contains(F.col("set_fields"), name)


def json_type(name: str) -> Column:
    """JSON type of a field: BIGINT, DECIMAL(..), DOUBLE, STRING, BOOLEAN, VOID,
    OBJECT<..> or ARRAY<..>; NULL when absent."""
    return F.schema_of_variant(field(name))


def is_json_null(name: str) -> Column:
    return F.coalesce(F.is_variant_null(field(name)), F.lit(False))


def is_number(name: str) -> Column:
    t = json_type(name)
    return F.coalesce(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
                      | t.startswith("DECIMAL"), F.lit(False))


def is_integer(name: str) -> Column:
    """True when the field is a JSON number with no fractional part."""
    as_double = F.try_variant_get(F.col(PAYLOAD), f"$.{name}", "double")
    return is_number(name) & (F.floor(as_double) == as_double)


def as_string(name: str) -> Column:
    """The field as text: a JSON string as is, other values as their JSON text."""
    return F.try_variant_get(F.col(PAYLOAD), f"$.{name}", "string")


def as_long(name: str) -> Column:
    """The field as an integer when it is an integral JSON number, else NULL."""
    return F.when(is_integer(name),
                  F.try_variant_get(F.col(PAYLOAD), f"$.{name}", "bigint"))


def is_truthy(name: str) -> Column:
    """JavaScript truthiness of a field: absent, null, false, 0, '' are falsy."""
    t = json_type(name)
    v = F.col(PAYLOAD)
    return (F.when(t.isNull() | (t == "VOID"), False)
            .when(t == "BOOLEAN", F.try_variant_get(v, f"$.{name}", "boolean"))
            .when(t == "STRING", F.length(F.try_variant_get(v, f"$.{name}", "string")) > 0)
            .when(is_number(name), F.try_variant_get(v, f"$.{name}", "double") != 0)
            .otherwise(True))


def path_id(cast: str = "bigint") -> Column:
    """The id segment of the path, cast to ``cast`` (NULL when none)."""
    return F.col("target").try_cast(cast) if cast != "string" else F.col("target")


# Body fields of each route and the types they are read as.
_BOOK_FIELDS = [("title", "string"), ("author", "string"), ("genre_id", "bigint"),
                ("publisher_id", "bigint"), ("cover_type_id", "bigint"),
                ("literature_type_id", "bigint"), ("year_published", "int"), ("pages", "int"),
                ("weight_g", "int"), ("dimensions", "string"), ("price", "decimal(10,2)"),
                ("old_price", "decimal(10,2)"), ("stock", "int"), ("isbn", "string"),
                ("cover_url", "string"), ("description", "string"), ("is_active", "boolean"),
                ("tag_new", "boolean"), ("tag_popular", "boolean")]
ROUTE_FIELDS: dict[str, list[tuple[str, str]]] = {
    "POST /api/history": [("book_id", "bigint")],
    "POST /api/cart": [("book_id", "bigint"), ("quantity", "bigint")],
    "PATCH /api/cart/:id": [("quantity", "bigint")],
    "DELETE /api/cart/:id": [],
    "POST /api/favorites": [("book_id", "bigint")],
    "DELETE /api/favorites/:id": [],
    "POST /api/reviews": [("book_id", "bigint"), ("rating", "double"), ("text", "string")],
    "PATCH /api/reviews/:id": [("status", "string")],
    "DELETE /api/reviews/:id": [],
    "POST /api/orders": [("items", "array<struct<book_id:bigint,quantity:bigint>>"),
                         ("delivery_address", "string"), ("promo_code", "string")],
    "PATCH /api/orders/:id": [("status", "string"), ("delivery_note", "string"),
                              ("tracking_number", "string")],
    "GET /api/orders/:id/items": [],
    "POST /api/auth/register": [("user_id", "string"), ("login", "string"), ("email", "string"),
                                ("password_hash", "string"), ("first_name", "string"),
                                ("last_name", "string"), ("phone", "string")],
    "POST /api/auth/login": [("login", "string")],
    "PUT /api/profile": [("first_name", "string"), ("last_name", "string"),
                         ("email", "string"), ("phone", "string")],
    "PUT /api/users/:id": [("first_name", "string"), ("last_name", "string"),
                           ("email", "string"), ("role", "string"), ("is_active", "boolean"),
                           ("password_hash", "string")],
    "DELETE /api/users/:id": [],
    "POST /api/books": _BOOK_FIELDS,
    "PUT /api/books/:id": _BOOK_FIELDS,
    "DELETE /api/books/:id": [],
    "POST /api/profile/telegram-token": [("token", "string")],
    "DELETE /api/profile/telegram": [],
    "POST /api/telegram/webhook": [("update_id", "bigint"), ("message.chat.id", "bigint"),
                                   ("message.text", "string")],
    "POST /api/promo/check": [("code", "string")],
}


def route_table_name(route: str) -> str:
    """A folder name for a route: 'PATCH /api/cart/:id' -> 'patch_cart_id'."""
    method, path = route.split(" ", 1)
    parts = [p.lstrip(":").replace("-", "_") for p in path.split("/") if p and p != "api"]
    return "_".join([method.lower()] + parts)


def with_stored_commands(t: ShopTables) -> ShopTables:
    """``t`` with its log parsed once and stored by route, for jobs that read many routes."""
    names = F.create_map(*[F.lit(text) for route in ROUTE_FIELDS for text in (route, route_table_name(route))])
    command = F.coalesce(names[F.col("route")], F.lit("other"))
    return t.with_tables(api_requests=store_by_route(parse_requests(t.api_requests).withColumn(COMMAND, command)))


def store_by_route(commands: DataFrame) -> DataFrame:
    """Write parsed requests into one folder per ``command`` and read them back."""
    folder = scratch_path(commands.sparkSession, "commands")
    commands.write.partitionBy(COMMAND).parquet(folder)
    return commands.sparkSession.read.schema(commands.schema).parquet(folder)


def write_command_tables(t: ShopTables, folder: str) -> DataFrame:
    """Write one typed command table per route, and the malformed rows apart.

    One scan and one write: every row carries the typed fields of its own
    route (other routes' fields are NULL) and lands in the partition
    ``command=<route name>``; malformed bodies land in ``command=quarantine``
    with their reason and raw body, requests of unknown routes in
    ``command=unrouted``. Returns the quarantined rows.
    """
    names = {route: route_table_name(route) for route in ROUTE_FIELDS}
    types: dict[str, str] = {}
    for route_fields in ROUTE_FIELDS.values():
        for name, dtype in route_fields:
            types.setdefault(name, dtype)
    parsed = parse_requests(t.api_requests)
    command = F.when(F.col("reason").isNotNull(), F.lit("quarantine"))
    for route, name in names.items():
        command = command.when(F.col("route") == route, F.lit(name))
    command = command.otherwise(F.lit("unrouted"))
    cols = []
    for name, dtype in types.items():
        routes = [r for r, fs in ROUTE_FIELDS.items() if any(n == name for n, _ in fs)]
        cols.append(F.when(F.col("route").isin(*routes) & F.col("reason").isNull(),
                           F.try_variant_get(F.col(PAYLOAD), f"$.{name}", dtype))
                    .alias(name.replace(".", "_")))
    out = parsed.select("seq", "ts", "actor_id", "actor_role", "route", "target", "set_fields",
                        "reason", F.when(F.col("reason").isNotNull(), F.col("body")).alias("body"),
                        *cols, command.alias("command"))
    out.write.partitionBy("command").parquet(folder)
    return (t.spark.read.parquet(folder).filter(F.col("command") == "quarantine")
            .select("seq", "route", "reason", "body"))


def run_read_request_log(spark, location, output=None):
    """The typed command table, read back from the per-route tables written
    to ``output`` (one parse of the log)."""
    t = ShopTables.open(spark, location)
    folder = output or scratch_path(spark, "commands")
    write_command_tables(t, folder)
    return (spark.read.parquet(folder)
            .select("seq", "ts", "actor_id", "actor_role", "route", "target", "set_fields",
                    "reason"))
