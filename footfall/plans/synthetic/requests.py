"""Generate random requests with the method, path and status distribution of a small online shop."""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.draws import Draws

# Traffic distributions, mapping each value to its relative weight.
METHODS = {"GET": 75, "POST": 15, "PUT": 3, "DELETE": 2, "HEAD": 5}
PROTOCOLS = {"HTTP/1.1": 85, "HTTP/1.0": 10, "HTTP/2.0": 5}
STATUSES = {200: 70, 301: 5, 304: 10, 404: 7, 500: 2, 403: 3, 401: 1, 201: 2}
COMMON_PATHS = {
    "/": 20,
    "/index.html": 10,
    "/login": 5,
    "/products": 15,
    "/images/logo.png": 8,
    "/favicon.ico": 7,
    "/api/users": 10,
}

# Components used to build other paths, domains and user agents.
_SECTIONS = (
    "archive articles brands deals docs forum gallery guides news reviews".split()
)
_WORDS = (
    "amber birch canyon delta ember fjord garnet harbor indigo juniper kelp lagoon meadow nectar "
    "orchid pebble quartz river saffron tundra umber valley willow yarrow zephyr"
).split()
_DOMAIN_SUFFIXES = ("example", "example.com", "example.net", "example.org", "test")
_PLATFORMS = (
    "Windows NT 10.0; Win64; x64",
    "Macintosh; Intel Mac OS X 10_15_7",
    "X11; Linux x86_64",
    "Linux; Android 14",
    "iPhone; CPU iPhone OS 17_4 like Mac OS X",
)
_BROWSERS = (
    "Gecko/20100101 Firefox",
    "AppleWebKit/537.36 (KHTML, like Gecko) Chrome",
    "AppleWebKit/537.36 (KHTML, like Gecko) Edg",
    "AppleWebKit/605.1.15 (KHTML, like Gecko) Safari",
)
# Sampling precomputed values takes fewer random draws than sampling each component. This keeps
# Spark's generated code small enough for the JVM to JIT-compile, making it several times faster.
_PATH_PREFIXES = [f"/{section}/{word}-" for section in _SECTIONS for word in _WORDS]
_DOMAINS = [f"{word}.{suffix}" for word in _WORDS for suffix in _DOMAIN_SUFFIXES]
_AGENTS = [
    f"Mozilla/5.0 ({platform}) {browser}/{version}.0"
    for platform, browser, version in product(_PLATFORMS, _BROWSERS, range(110, 130))
]


def synthesize_requests(spark: SparkSession, n: int = 1000, seed: int = 0) -> DataFrame:
    """Generate `n` requests without timestamps, with a zero-based `id`."""
    return with_random_request(spark.range(n), "id", seed)


def with_random_request(df: DataFrame, key: str, seed: int = 0) -> DataFrame:
    """Add random request columns that depend only on each row's `key` and the seed."""
    rng = Draws(key, seed)
    octets = (rng.integer(f"octet {position}", 0, 255) for position in (2, 3, 4))
    with_random_fields = df.withColumns(
        {
            "method": rng.weighted("method", METHODS),
            "status": rng.weighted("status", STATUSES),
            "_page": rng.weighted("page", COMMON_PATHS),
            "_previous_page": rng.weighted("previous page", COMMON_PATHS),
        }
    )
    return with_random_fields.select(
        *df.columns,
        F.concat_ws(".", rng.integer("octet 1", 1, 223), *octets).alias("ip"),
        "method",
        _random_url(rng, F.col("_page")).alias("url"),
        rng.weighted("protocol", PROTOCOLS).alias("protocol"),
        _random_referrer(rng, F.col("_previous_page")).alias("referrer"),
        rng.one_of("agent", _AGENTS).alias("user_agent"),
        "status",
        _size(rng).alias("size"),
    )


def _random_path(rng: Draws, name: str) -> Column:
    return F.concat(
        rng.one_of(f"{name} start", _PATH_PREFIXES), rng.one_of(f"{name} end", _WORDS)
    )


def _random_url(rng: Draws, page: Column) -> Column:
    needs_user_id = (page == "/api/users") & (F.col("method") != "POST")
    resource_id = F.when(page == "/products", rng.integer("product", 1, 1000)).when(
        needs_user_id, rng.integer("user", 1, 500)
    )
    common_url = F.concat_ws("/", page, resource_id)
    return F.when(rng.chance("common page", 0.6), common_url).otherwise(
        _random_path(rng, "url")
    )


def _random_referrer(rng: Draws, page: Column) -> Column:
    domain = rng.one_of("domain", _DOMAINS)
    common_url = F.concat(
        F.lit("http://"), domain, F.when(page == "/", "/index.html").otherwise(page)
    )
    long_tail_url = F.concat(
        F.lit("https://www."), domain, _random_path(rng, "referrer")
    )
    return (
        F.when(rng.chance("no referrer", 0.5), "-")
        .when(rng.chance("common referrer", 0.5), common_url)
        .otherwise(long_tail_url)
    )


def _size(rng: Draws) -> Column:
    """Generate a response size: small for errors and redirects, 0 for a 304 or successful HEAD."""
    status = F.col("status")
    return (
        F.when(status == 304, 0)
        .when(status >= 400, rng.integer("size", 50, 500))
        .when(status >= 300, rng.integer("size", 0, 200))
        .when(F.col("method") == "HEAD", 0)
        .otherwise(rng.integer("size", 500, 15000))
    )
