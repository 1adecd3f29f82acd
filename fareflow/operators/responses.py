"""Classify logged fetch outcomes.

Rules, first match wins: no response or HTTP 429 is transient (retrying may help); HTTP
400 is permanent with the API's error text; any other non-200 status is permanent; a body
that is not a JSON object is permanent; an object with a top-level "error" key (even a
null one) is permanent; everything else is a usable search response.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.functions import payload as P
from fareflow.functions.keys import valid_route
from fareflow.functions.text import redact_api_key

OK, TRANSIENT, PERMANENT = "ok", "transient", "permanent"


def distinct_responses(log: DataFrame) -> DataFrame:
    """One row per response_id; rows delivered twice are identical copies."""
    return log.dropDuplicates(["response_id"])


def with_outcome(log: DataFrame) -> DataFrame:
    """Add ``outcome`` and ``detail`` to response log rows."""
    body = P.parse("body")
    obj = P.is_object(body)
    error = P.get(body, "$.error")
    has_error = obj & error.isNotNull()
    status = F.col("status")
    outcome = (F.when(status.isNull() | (status == 429), F.lit(TRANSIENT))
               .when(status != 200, F.lit(PERMANENT))
               .when(~F.coalesce(obj, F.lit(False)), F.lit(PERMANENT))
               .when(has_error, F.lit(PERMANENT))
               .otherwise(F.lit(OK)))
    detail = (F.when(status.isNull() | (status == 429), F.lit(None).cast("string"))
              .when(status == 400, F.when(has_error, P.text(body, "$.error"))
                    .otherwise(F.col("body")))
              .when(status != 200, F.concat(F.lit("HTTP "), status.cast("string")))
              .when(~F.coalesce(obj, F.lit(False)), F.lit("invalid JSON"))
              .when(has_error, P.text(body, "$.error")))
    return log.withColumn("outcome", outcome).withColumn("detail", detail)


def is_success(status="status", body="body"):
    """HTTP 200 with a JSON object body that has no top-level "error" key."""
    v = P.parse(body)
    return ((F.col(status) == 200) & F.coalesce(P.is_object(v), F.lit(False))
            & P.get(v, "$.error").isNull())


def classify_responses(log: DataFrame) -> DataFrame:
    """One row per response_id with outcome, detail, redacted error and a code check.

    Bodies are classified where they are read, so only narrow rows are shuffled to find the
    responses that were delivered twice.
    """
    classified = with_outcome(log).select(
        "response_id", "origin", "destination", "departure_date", "run_date", "status", "attempts",
        "outcome", "detail", redact_api_key("error").alias("error_redacted"),
        F.coalesce(valid_route(), F.lit(False)).alias("valid_codes"))
    return distinct_responses(classified)
