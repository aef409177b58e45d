"""Reports on query string parameters and site search terms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions import measures
from footfall.functions.text import ascii_lower
from footfall.functions.urls import decode_form_value, split_query_params


def query_parameter_usage(requests: DataFrame) -> DataFrame:
    """Count requests, occurrences and distinct values per parameter, with its most common value.

    Names and values are not decoded or normalized. A name without `=` has an empty value.
    """
    # Each request emits one row per parameter occurrence, plus one null-valued row per distinct
    # name, so requests and occurrences can be counted in the same pass.
    params = (
        requests.filter(F.col("url").contains("?"))
        .select(split_query_params().alias("pieces"))
        .withColumn(
            "names",
            F.expr("transform(pieces, piece -> substring_index(piece, '=', 1))"),
        )
        .selectExpr("""inline(concat(
                zip_with(names, pieces, (name, piece) ->
                    named_struct('name', name, 'value', substring(piece, length(name) + 2))),
                transform(array_distinct(names), name ->
                    named_struct('name', name, 'value', string(NULL)))
            ))""")
        .filter(F.col("name") != "")
    )
    value_counts = params.groupBy("name", "value").agg(
        F.count_if(F.col("value").isNull()).alias("requests"),
        F.count("value").alias("occurrences"),
    )
    return value_counts.groupBy("name").agg(
        *measures.sum_columns("requests", "occurrences"),
        F.count("value").alias("distinct_values"),
        measures.argmax("value", by="occurrences").alias("top_value"),
    )


def site_search_terms(
    requests: DataFrame, search_path: str = "/search", param_name: str = "q"
) -> DataFrame:
    """Count searches and hosts per term, after decoding, lowercasing and normalizing spaces.

    The term comes from the first `param_name` parameter. Searches with invalid escapes are dropped.
    """
    prefix = f"{param_name}="
    search_param = F.get(
        F.filter(split_query_params(), lambda param: param.startswith(prefix)), 0
    )
    decoded_term = decode_form_value(F.substr("piece", F.lit(len(prefix) + 1)))
    term = F.trim(F.regexp_replace(ascii_lower(decoded_term), " {2,}", " "))
    return (
        requests.filter(F.col("url").startswith(f"{search_path}?"))
        .select("ip", search_param.alias("piece"))
        .groupBy(term.alias("term"))
        .agg(F.count("*").alias("searches"), measures.hosts())
        .filter(F.col("term") != "")
    )
