"""Tool calls in conversations, linked to their results and written as canonical JSON.

Calls and results are joined by conversation and call id. A call may name an
earlier one that it builds on; calls are numbered so that each comes after the
one it needs. Arguments are checked against the tools' declared fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.frames import small_side, stored

KEY = ["conv_id", "call_id"]
KINDS = {"STRING": "string", "BIGINT": "integer", "BOOLEAN": "boolean", "DOUBLE": "number", "DECIMAL": "number",
         "OBJECT": "object", "ARRAY": "array"}


def call_steps(calls: DataFrame) -> DataFrame:
    """``conv_id, call_id, step``: how many calls each one builds on; null if they form a circle.

    Each round doubles the distance that a call has looked back, so the rounds
    grow with the logarithm of the longest chain. A call that names no call, or
    an unknown one, has step 0.
    """
    ids = calls.where("conv_id is not null and call_id is not null").groupBy(*KEY).agg(F.min("after").alias("after"))
    known = ids.select("conv_id", F.col("call_id").alias("after"), F.lit(True).alias("known"))
    steps = stored(ids.join(known, ["conv_id", "after"], "left").select(
        *KEY, F.when(F.col("known"), F.col("after")).alias("back"), F.col("known").isNotNull().cast("int").alias("step")),
        "call-steps")
    rounds = steps.count().bit_length()
    while rounds and not steps.where("back is not null").isEmpty():
        earlier = steps.select("conv_id", F.col("call_id").alias("back"), F.col("back").alias("further"),
                               F.col("step").alias("more"))
        steps = stored(steps.join(earlier, ["conv_id", "back"], "left").select(
            *KEY, F.col("further").alias("back"), (F.col("step") + F.coalesce("more", F.lit(0))).alias("step")),
            "call-steps")
        rounds -= 1
    return steps.select(*KEY, F.when(F.col("back").isNull(), F.col("step")).alias("step"))


def _problems(given: Column, fields: Column) -> Column:
    """What is wrong with the arguments ``given`` (a map of variants), as sorted texts."""
    kinds = F.create_map(*(F.lit(x) for pair in KINDS.items() for x in pair))

    def wrong(field: Column) -> Column:
        value = given[field["field"]]
        kind = kinds[F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)]
        fits = (kind == field["type"]) | ((kind == "integer") & (field["type"] == "number"))
        return F.when(value.isNull(), F.when(field["required"], F.concat(F.lit("missing "), field["field"]))).when(
            ~F.coalesce(fits, F.lit(False)), F.concat(F.lit("wrong type "), field["field"]))

    unknown = F.transform(F.array_except(F.map_keys(given), F.transform(fields, lambda field: field["field"])),
                          lambda name: F.concat(F.lit("unknown "), name))
    return F.array_sort(F.concat(F.array_compact(F.transform(fields, wrong)), unknown))


#: The strings, numbers and other parts of JSON text.
JSON_PARTS = r'"(?:[^"\\]|\\.)*+"|-?[0-9][0-9.eE+-]*+|[^"0-9-]++'


def with_plain_numbers(json: Column) -> Column:
    """``json`` with equal numbers written alike: whole ones below 10^21 as plain digits, others as doubles are."""
    def written(part: Column) -> Column:
        value = part.try_cast("double")
        whole = (value == F.round(value)) & (F.abs(value) < 1e21)
        number = F.when(whole, value.try_cast("decimal(38,0)").cast("string")).otherwise(value.cast("string"))
        return F.when(part.rlike("^-?[0-9]+[.eE]"), number).otherwise(part)

    parts = F.regexp_extract_all(json, F.lit(JSON_PARTS), F.lit(0))
    return F.when(json.rlike("[0-9][.eE]"), F.array_join(F.transform(parts, written), "")).otherwise(json)


def _message(**parts: Column) -> Column:
    return F.to_json(F.struct(*(parts[name].alias(name) for name in sorted(parts))))


def _spare_results(calls: DataFrame, results: DataFrame, answers: DataFrame) -> DataFrame:
    """The results that no call's message holds, as rows of :func:`linked_calls`."""
    used = answers.join(calls.select(*KEY), KEY, "left_semi").withColumnRenamed("content", "used")
    spare = results.select(*KEY, "content").join(used, KEY, "left").where(
        F.col("answered").isNull() | ~F.col("content").eqNullSafe(F.col("used")))
    problem = F.when(F.col("answered").isNull(), "result without call").otherwise("further result")
    return spare.select(*KEY, F.lit(None).cast("int").alias("step"), F.array(problem).alias("problems"),
                        F.lit(None).cast("boolean").alias("answered"),
                        _message(id=F.col("call_id"), result=F.col("content")).alias("message"))


def linked_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call, and one per result left over: ``conv_id, call_id, step, problems, answered, message``.

    ``calls`` hold ``conv_id, call_id, after, name, arguments`` (JSON text),
    ``results`` ``conv_id, call_id, content`` and ``tools`` one row per field:
    ``name, field, type, required``. ``problems`` is empty for a valid call.
    ``message`` is JSON with sorted keys, no spaces and one way to write equal numbers. Repeated calls each give
    a row; of several results of a call the smallest counts. Calls without an id
    have step 0 and no result. Other columns are ignored.

    Results that differ from the one that counts have the problem ``further
    result``, and those that belong to no call or have no id ``result without
    call``. Their rows have neither ``step`` nor ``answered``.
    """
    schemas = stored(tools.where("name is not null").groupBy("name").agg(F.sort_array(F.collect_set(
        F.struct("field", "type", "required"))).alias("fields")), "tools")
    answers = results.groupBy(*KEY).agg(F.min("content").alias("content"), F.lit(True).alias("answered"))
    linked = (calls.select(*KEY, "name", "arguments").join(answers, KEY, "left").join(call_steps(calls), KEY, "left")
              .join(small_side(schemas), "name", "left"))
    parsed = linked.withColumn("given", F.try_parse_json("arguments"))
    parsed = parsed.withColumn("map", F.try_variant_get("given", "$", "map<string,variant>"))
    known = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    problems = (F.when(F.col("fields").isNull(), F.array(F.lit("unknown tool")))
                .when(F.col("map").isNull(), F.array(F.lit("arguments are no JSON object")))
                .otherwise(_problems(F.col("map"), F.col("fields"))))
    circle = F.when(known & F.col("step").isNull(), F.array(F.lit("circular"))).otherwise(F.array().cast("array<string>"))
    message = _message(arguments=F.col("given"), id=F.col("call_id"), name=F.col("name"), result=F.col("content"))
    message = with_plain_numbers(message)
    found = parsed.select(*KEY, F.when(known, F.col("step")).otherwise(0).alias("step"),
                         F.concat(problems, circle).alias("problems"),
                         F.coalesce("answered", F.lit(False)).alias("answered"), message.alias("message"))
    return found.unionByName(_spare_results(calls, results, answers))
