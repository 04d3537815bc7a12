"""Formatting chats with tool calls: link calls to their results, order them, validate arguments, write canonical JSON.

A call may use the results of others, which it names in ``uses``. Levels order the calls: a call comes after all that it
uses. Messages stay one row each, however long a conversation is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orrery.llm.graph import keep, with_group_row

#: What the type names of a tool's schema accept, as SQL types of a parsed JSON value.
JSON_TYPES = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|DECIMAL.*", "boolean": "BOOLEAN", "array": "ARRAY.*", "object": "OBJECT.*"}


def argument_errors(name: Column, arguments: Column, tools: dict[str, dict[str, tuple[str, bool]]]) -> Column:
    """What is wrong with a call's ``arguments`` (JSON text), as an array of messages.

    ``tools`` gives each tool's parameters: their type, and whether they are required.
    """
    parsed = F.try_parse_json(arguments)
    keys = F.coalesce(F.json_object_keys(arguments), F.array().cast("array<string>"))
    checks = F.array(F.concat(F.lit("unknown tool "), F.coalesce(name, F.lit(""))))
    for tool, parameters in tools.items():
        wrong = [F.transform(F.array_except(keys, F.array(*map(F.lit, parameters)).cast("array<string>")), lambda key: F.concat(F.lit("unknown argument "), key))]
        for parameter, (kind, required) in parameters.items():
            there = F.array_contains(keys, parameter)
            fits = F.schema_of_variant(F.try_variant_get(parsed, f"$.{parameter}", "variant")).rlike(f"^({JSON_TYPES[kind]})$")
            wrong.append(F.array(F.when(there & ~F.coalesce(fits, F.lit(False)), f"{parameter} is not of type {kind}"),
                                 F.when(~there, f"{parameter} is missing") if required else F.lit(None).cast("string")))
        checks = F.when(name == tool, F.array_compact(F.concat(*wrong))).otherwise(checks)
    return F.when(parsed.isNull() | F.json_object_keys(arguments).isNull(), F.array(F.lit("arguments are not a JSON object"))).otherwise(checks)


def earlier_calls(calls: DataFrame, mentions: DataFrame) -> DataFrame:
    """``mentions`` with ``call``, the latest call before it that has the same ``name``, or else the first one after it.

    ``calls`` has ``row``, ``name`` and ``at``, its place in the conversation; ``mentions`` has ``name``, ``at`` and other columns. Calls and
    mentions of one name are read once in each direction, so names that are used again and again make no pairs.
    """
    both = calls.select("name", "at", F.col("row").alias("call")).unionByName(mentions.withColumn("mention", F.lit(True)), allowMissingColumns=True)
    forth, back = (Window.partitionBy("name").orderBy(order("at"), F.col("mention").isNotNull()) for order in (F.asc, F.desc))
    before, after = (F.last("call", ignorenulls=True).over(way.rowsBetween(Window.unboundedPreceding, 0)) for way in (forth, back))
    found = both.withColumn("before", before).withColumn("after", after).where("mention")
    return found.select(*mentions.columns, F.coalesce("before", "after").alias("call"), F.col("before").isNotNull().alias("is_earlier"))


def call_levels(calls: DataFrame, uses: DataFrame) -> DataFrame:
    """``call`` and ``level`` of each call: 0 if it uses no other, else one more than the highest that it uses.

    ``uses`` names pairs of ``calls``: ``call`` uses ``used``. Calls that wait for each other in a circle have no level. One pass a level.
    """
    ids, uses = keep(calls.select("call").distinct()), keep(uses.select("call", "used").distinct())
    done = keep(ids.join(uses, "call", "left_anti").withColumn("level", F.lit(0)))
    waiting, level = keep(uses.select("call").distinct()), 0
    while not waiting.isEmpty():
        level += 1
        open_uses = uses.join(waiting, "call", "left_semi").join(done.select(F.col("call").alias("used")), "used", "left_anti")
        ready = keep(waiting.join(open_uses, "call", "left_anti"))
        if ready.isEmpty():
            break
        done = keep(done.union(ready.withColumn("level", F.lit(level))))
        waiting = keep(waiting.join(ready, "call", "left_anti"))
    return done.union(waiting.withColumn("level", F.lit(None).cast("int")))


def ordered_calls(calls: DataFrame, uses: DataFrame) -> DataFrame:
    """``row`` and ``level`` of each call, higher than the levels of all calls that it uses.

    Where every use in a conversation points to an earlier turn, the turns are in such an order already, however long the chains are:
    the level is the number of turns since the conversation's first call, or 0 without uses. Only other conversations need passes.
    """
    tangled = keep(uses.where("NOT is_earlier").select("conv").distinct())
    rounds = call_levels(calls.join(tangled, "conv", "left_semi").select(F.col("row").alias("call")),
                         uses.join(tangled, "conv", "left_semi").select(F.col("row").alias("call"), F.col("call").alias("used")))
    plain = calls.join(tangled, "conv", "left_anti")
    first = plain.groupBy("conv").agg(F.min("turn").alias("first"), F.count(F.lit(1)).alias("n"))
    late = with_group_row(plain.join(uses.select("row").distinct(), "row", "left_semi"), first, "conv").select("row", (F.col("turn") - F.col("first")).cast("int").alias("level"))
    return rounds.withColumnRenamed("call", "row").union(late)  # the other calls have level 0


def format_chats(messages: DataFrame, tools: dict[str, dict[str, tuple[str, bool]]]) -> DataFrame:
    """One canonical JSON object for each message that is not a linked result.

    ``messages`` needs ``conv_id``, ``turn``, ``role``, ``text``, ``call_id``, ``tool``, ``arguments`` (JSON text) and ``uses``
    (ids of other calls). A row with a ``tool`` is a call; one of role ``tool`` is the result for its ``call_id``. Identifiers
    count within their conversation; rows without a ``conv_id`` are one conversation. Returns ``conv_id``, ``turn``, ``level``,
    ``json`` and ``errors``.

    An identifier may be used again: a result belongs to the latest call of its identifier that is not after it, and a use means the
    latest earlier call. A call's JSON holds its first result by turn and text; each further one is a message of its own. Such a
    repeated result, a result without an earlier call, a call without a result or with bad arguments, and a circle of calls are reported
    in ``errors``. Calls that lack a turn come first. Keys are in alphabetical order, without spaces, and null fields are left out.
    """
    name = lambda call_id: F.struct(F.col("conv_id").alias("conv_id"), call_id.alias("call_id"))  # equal also where both lack a conv_id
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(-1))
    rows = keep(messages.select("conv_id", "turn", "role", "text", "call_id", "tool", "arguments", name(F.col("call_id")).alias("name"), "uses",
                                F.struct("conv_id").alias("conv"), F.monotonically_increasing_id().alias("row")))
    calls = rows.where("tool IS NOT NULL")
    answers = rows.where("role = 'tool' AND tool IS NULL")
    others = rows.where("tool IS NULL AND NOT (role <=> 'tool')")
    # Within a turn, uses come before calls, and results after them.
    placed = keep(calls.where("call_id IS NOT NULL").select("row", "conv", "name", turn.alias("turn"), F.struct(turn.alias("turn"), F.lit(1).alias("part"), "row").alias("at")))
    at = lambda part: F.struct(turn.alias("turn"), F.lit(part).alias("part"), F.col("row")).alias("at")
    given = keep(earlier_calls(placed, answers.where("call_id IS NOT NULL").select("name", at(2), "row", "turn", "text")).where("is_earlier AND call IS NOT NULL"))
    first = given.groupBy("call").agg(F.min(F.struct("turn", "text", "row")).alias("answer")).withColumnRenamed("call", "row")
    used = (calls.where("call_id IS NOT NULL").select("conv_id", "conv", "row", at(0), "uses")
            .select("conv_id", "conv", "row", "at", F.explode("uses").alias("used")).select(name(F.col("used")).alias("name"), "conv", "row", "at"))
    levels = ordered_calls(placed, keep(earlier_calls(placed, used).where("call IS NOT NULL"))).withColumn("ordered", F.lit(True))
    linked = calls.join(first, "row", "left").join(levels, "row", "left").withColumn("level", F.when(F.col("ordered"), F.col("level")).otherwise(0))
    arguments = F.coalesce(F.to_json(F.try_parse_json("arguments")), F.to_json(F.struct(F.col("arguments").alias("text"))))
    quoted = lambda column: F.substring(F.to_json(F.struct(F.col(column).alias("a"))), F.lit(6), F.length(F.to_json(F.struct(F.col(column).alias("a")))) - 6)
    parts = [F.concat(F.lit('"arguments":'), arguments), *(F.when(F.col(c).isNotNull(), F.concat(F.lit(f'"{key}":'), quoted(c)))
             for key, c in (("content", "text"), ("id", "call_id"), ("name", "tool"), ("result", "answer.text"), ("role", "role")))]
    errors = F.concat(argument_errors(F.col("tool"), F.col("arguments"), tools), F.array_compact(F.array(
        F.when(F.col("answer").isNull(), "no result"), F.when(F.col("level").isNull(), "circular use"), F.when(F.col("call_id").isNull(), "no identifier"))))
    unused = answers.join(first.select("answer.row"), "row", "left_anti").join(given.select("row", F.lit(True).alias("late")), "row", "left")
    reason = F.when(F.col("late"), "repeated result").otherwise("no call")
    plain = F.to_json(F.struct(F.col("call_id").alias("call_id"), F.col("text").alias("content"), F.col("role").alias("role")))
    return (linked.select("conv_id", "turn", "level", F.concat(F.lit("{"), F.concat_ws(",", *parts), F.lit("}")).alias("json"), errors.alias("errors"))
            .unionByName(others.select("conv_id", "turn", F.lit(0).alias("level"), plain.alias("json"), F.array().cast("array<string>").alias("errors")))
            .unionByName(unused.select("conv_id", "turn", F.lit(0).alias("level"), plain.alias("json"), F.array(reason).alias("errors"))))
