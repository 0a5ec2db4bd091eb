"""Salvaging the JSON verdict from free-text model replies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from stratus.functions.json import whole_json

# Candidate patterns, tried in order: a json-tagged fence, a bare fence, and
# everything from the first '{' to the last '}'. All matches are greedy.
CANDIDATES = [
    ("json_fence", r"(?s)```json\s*(\{.*\})\s*```"),
    ("bare_fence", r"(?s)```\s*(\{.*\})\s*```"),
    ("braces", r"(?s)(\{.*\})"),
]
RISK_LEVELS = ["low", "medium", "high", "very_high"]


def _parsed_object(candidate: Column) -> Column:
    """The candidate's members when it is exactly one JSON object, else null."""
    return F.when(whole_json(candidate).startswith("{"), F.map_entries(
        F.from_json(candidate, "map<string, variant>")))


def _member(members: Column, name: str, json_type: str, spark_type: str) -> Column:
    """A member of that JSON type; of members with one name the last counts."""
    m = F.try_element_at(F.filter(members, lambda e: e["key"] == name), F.lit(-1))["value"]
    return F.when(F.schema_of_variant(m) == json_type, F.try_variant_get(m, "$", spark_type))


def extract_json(replies: DataFrame, text_col: str = "text", *keep: str) -> DataFrame:
    """The verdict in each reply; columns named in ``keep`` are passed on."""
    text = F.col(text_col)
    df = replies
    for name, pattern in CANDIDATES:
        cand = F.regexp_extract(text, pattern, 1)
        df = df.withColumns({f"_c_{name}": cand, f"_o_{name}": _parsed_object(cand)})
    source = F.coalesce(*[F.when(F.col(f"_o_{n}").isNotNull(), F.lit(n)) for n, _ in CANDIDATES],
                        F.lit("none"))
    obj = F.coalesce(*[F.col(f"_o_{n}") for n, _ in CANDIDATES])
    df = df.withColumns({"source": source, "_obj": obj})
    keys = F.coalesce(F.array_sort(F.array_distinct(F.transform("_obj", lambda e: e["key"]))),
                      F.array().cast("array<string>"))
    parse_error = F.col("source") == "none"
    return df.select(
        "response_id", "source", parse_error.alias("parse_error"),
        _member(F.col("_obj"), "suitable", "BOOLEAN", "boolean").alias("suitable"),
        _member(F.col("_obj"), "risk_level", "STRING", "string").alias("risk_level"),
        _member(F.col("_obj"), "recommendation", "STRING", "string").alias("recommendation"),
        keys.alias("keys"),
        F.when(parse_error, text).alias("summary"), *keep)


def audit_verdicts(replies: DataFrame, assessments: DataFrame) -> DataFrame:
    """Each reply's verdict beside the rules' verdict on the same request.

    ``assessments`` has one row per ``request_id``. A reply that repeats counts once.
    ``risk_gap`` is the reply's risk level minus the rules'.
    """
    verdicts = extract_json(replies.dropDuplicates(["response_id"]), "text", "request_id")
    rules = assessments.select("request_id", F.col("suitable").alias("rule_suitable"),
                               F.col("risk_level").alias("rule_risk"))
    model, rule = F.col("suitable"), F.col("rule_suitable")
    outcome = (F.when(model.isNull(), "no_verdict").when(rule.isNull(), "not_judged").when(model == rule, "agree")
               .when(model, "unsafe_miss").otherwise("overcautious"))

    def level(name: str) -> Column:
        return F.nullif(F.array_position(F.lit(RISK_LEVELS), F.col(name)), F.lit(0)).cast("int")

    return verdicts.join(rules, "request_id", "left").select(
        "response_id", "request_id", model.alias("model_suitable"), "rule_suitable",
        F.col("risk_level").alias("model_risk"), "rule_risk", outcome.alias("outcome"),
        (level("risk_level") - level("rule_risk")).alias("risk_gap"))
