"""Map five-digit airport ids to known airport codes, using services that appear with both identifiers.

A service is keyed by role (origin or destination), airline, flight number and scheduled departure time. It
recurs on many days, so if some of its flights use a numeric id and others use a known code, the two most
likely refer to the same airport.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, when

from airlag.functions.general import mode_from_counts, ratio_or_zero
from airlag.operators.enrichment import CODE
from airlag.operators.lookup import Lookup, fits_broadcast, left_join
from airlag.scratch import materialize

ROLES = ("origin", "destination")

_SERVICE_KEYS = ["role", "airline", "flight_number", "scheduled_departure"]


def resolve_airport_ids(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Resolve each ``airport_id`` (five ASCII digits, not in ``airports``) by majority vote, one row per id.

    A known code gets one vote for each service it shares with the id. ``leading_code`` has the most ``votes``,
    ``agreement`` is its share of ``total_votes``, and ``code`` is the leading code if that share exceeds 0.5,
    otherwise null. ``flights`` counts the flights with the id as origin or destination.
    """
    endpoints = flights.selectExpr(
        *_SERVICE_KEYS[1:],
        """stack(2, 'origin', origin_airport, true,
                    'destination', destination_airport, NOT destination_airport <=> origin_airport)
           AS (role, airport, is_first_mention)""",
    )
    usage_counts = endpoints.groupBy(*_SERVICE_KEYS, "airport").agg(
        count_if("is_first_mention").alias("flights")
    )
    known_codes = materialize(
        airports.selectExpr(f"{CODE} AS airport", "true AS is_listed")
        .dropna()
        .distinct()
    )
    usage_counts = left_join(
        materialize(usage_counts), Lookup.measured(known_codes, "airport")
    )
    ids = usage_counts.filter(
        col("is_listed").isNull() & col("airport").rlike(r"\A[0-9]{5}\z")
    )
    ids = ids.withColumnRenamed("airport", "airport_id")

    # Both sides have one row per service and identifier, so the join size is independent of flights per service.
    codes = usage_counts.filter("is_listed").select(
        *_SERVICE_KEYS, col("airport").alias("code")
    )
    vote_counts = (
        ids.join(codes, _SERVICE_KEYS)
        .groupBy("airport_id", "code")
        .agg(count("*").alias("votes"))
    )
    vote_summary = vote_counts.groupBy("airport_id").agg(
        mode_from_counts("code", "votes").alias("leading_code"),
        F.max("votes").alias("votes"),
        F.sum("votes").alias("total_votes"),
    )
    flight_counts = ids.groupBy("airport_id").agg(F.sum("flights").alias("flights"))
    id_stats = flight_counts.join(vote_summary, "airport_id", "left").fillna(0)
    code = when(2 * col("votes") > col("total_votes"), col("leading_code")).alias(
        "code"
    )
    agreement = ratio_or_zero(col("votes"), col("total_votes")).alias("agreement")
    return id_stats.select(
        "airport_id", code, "leading_code", "votes", "total_votes", agreement, "flights"
    )


def repair_airport_ids(flights: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Replace resolved airport ids with their codes, using a stored result of :func:`resolve_airport_ids`.

    Adds ``origin_agreement`` and ``destination_agreement``, which are null where the original value was not an id.
    """
    id_mapping = id_mapping.select("airport_id", "code", "agreement")
    broadcastable = fits_broadcast(id_mapping)
    for role in ROLES:
        airport_col = f"{role}_airport"
        lookup = Lookup(
            id_mapping.toDF(airport_col, "_code", f"{role}_agreement"),
            [airport_col],
            broadcastable,
        )
        flights = (
            left_join(flights, lookup)
            .withColumn(airport_col, coalesce("_code", airport_col))
            .drop("_code")
        )
    return flights
