"""Find broken conversations and repair them with the fewest changes.

A conversation is the rows with one ``conv_id``, ordered by turn (missing
turns first), then role and text.  A turn is blank (no visible character), a
duplicate (role and text came before), or truncated (its last visible
character ends no sentence); the first of these counts.  The repaired roles
are at most one system turn, then user and assistant in turn, or nothing.

``repair_conversations`` works in four steps:

1. Each turn becomes one letter, and every ``PART`` turns of a conversation one string.
2. :func:`riskflow.llm.edit_paths.cheapest` solves each part for every state in
   which it may begin, so a very long conversation is spread over tasks.
3. The parts of a conversation are joined to its cheapest edit path.
4. Each turn looks up its own edits.  Turns move once, to their conversation,
   and are sorted there on disk if need be.

Odd rows: a missing or empty text is blank, a missing or empty role fits
nothing and can only be changed, rows without ``conv_id`` form one
conversation, copies of a row are duplicates.  An empty table gives an empty
result; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskflow.llm.edit_paths import FOLLOWS, START, cheapest, join_parts
from riskflow.session import checkpoint_dir

PART = 4096
SPACES = "\t\n\x0b\x0c\r "
#: Stands for a missing conv_id between the steps, so that joins find it.
NO_ID = (1 << 63) - 1
COUNTS = ("blank", "duplicate", "truncated", "illegal", "new_turns")


def _count(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False)).cast("int")


def find_faults(turns: DataFrame) -> DataFrame:
    """Every turn with its place in the conversation (``position``, from 0) and 0 or 1 for each kind of fault."""
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("position")
    rows = turns.select(F.coalesce(F.col("conv_id").cast("long"), F.lit(NO_ID)).alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    initial, last = F.left("role", F.lit(1)), F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    rows = rows.withColumns({
        "position": (F.row_number().over(order) - 1).cast("long"),
        "illegal": _count(~F.concat(F.lag(initial).over(order), initial).isin("su", "ua", "au")),
        "new_turns": _count(F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order)))})
    blank, repeated = last == "", F.row_number().over(same) > 1
    return rows.withColumns({"blank": _count(blank), "duplicate": _count(~blank & repeated),
                             "truncated": _count(~blank & ~repeated & ~last.isin(".", "!", "?"))})


def code_of() -> Column:
    """The letter that stands for a turn in an edit search."""
    initial = F.left("role", F.lit(1))
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    return (F.when((F.col("blank") == 1) | (F.col("duplicate") == 1), "D")
            .when(F.col("truncated") == 1, F.upper(letter)).otherwise(letter))


WAYS = "array<struct<state: int, to: int, cost: bigint, edits: string>>"


def _solve_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces each part's letters by all cheapest ways through it."""
    kind = pa.list_(pa.struct([("state", pa.int32()), ("to", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())]))
    for batch in batches:
        ways = [[{"state": state, "to": to, "cost": cost, "edits": edits} for state in (FOLLOWS if part else (START,))
                 for to, (cost, edits) in cheapest(codes, state).items()]
                for part, codes in zip(batch["part"].to_pylist(), batch["codes"].to_pylist(), strict=True)]
        yield batch.drop_columns(["codes"]).append_column("ways", pa.array(ways, kind))


def turn_edits(pieces: list[str]) -> list[list[str]]:
    """For each turn of each part, what happens at it and which role comes of it.

    ``u`` and ``a`` insert a turn, ``U`` and ``A`` give the turn that role, ``K`` keeps and ``D`` deletes it.
    What is inserted behind the last turn stands in the last entry too.
    """
    system, place, waiting, found = sum(len(p) - p.count("D") for p in pieces) % 2, 0, "", []
    for piece in pieces:
        found.append([])
        for edit in piece:
            role = "ua"[(place - system) % 2]
            place += edit != "D"
            waiting += role if edit == "I" else role.upper() if edit == "R" else edit
            if edit != "I":
                found[-1].append(waiting)
                waiting = ""
    found[-1][-1] += waiting
    return found


def _join_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces the ways through the parts of each conversation by its cost, its edit path and the edits at each turn."""
    for batch in batches:
        costs, audits, edits = [], [], []
        for parts in batch["parts"].to_pylist():
            ways = [{} for _ in parts]
            for part, found in zip(parts, ways, strict=True):
                for way in part["ways"]:
                    found.setdefault(way["state"], {})[way["to"]] = way["cost"], way["edits"]
            cost, chosen = join_parts(ways)
            pieces = [piece for _, piece in chosen]
            costs.append(cost)
            audits.append("".join(pieces))
            edits.append(turn_edits(pieces))
        out = batch.drop_columns(["parts"])
        for name, values, kind in (("cost", costs, pa.int64()), ("audit", audits, pa.string()), ("edits", edits, pa.list_(pa.list_(pa.string())))):
            out = out.append_column(name, pa.array(values, kind))
        yield out


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report on each conversation, and the turns of all conversations after the repair.

    The report has ``gaps`` (missing turn numbers), how many turns have each fault,
    ``illegal`` (neighbours whose roles may not follow each other), ``cost`` and ``audit``, the
    edits as a string of K, R, D and I.  The repaired turns have ``conv_id``, ``position``, ``step``
    (their order), ``role`` and ``text``.
    """
    spread = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = find_faults(turns).withColumn("part", F.floor(F.col("position") / PART).cast("int"))
    letters = F.array_sort(F.collect_list(F.struct("position", code_of().alias("code"))))
    parts = found.groupBy("conv_id", "part").agg(
        *[F.sum(c).alias(c) for c in COUNTS], F.min("turn").alias("least"), F.max("turn").alias("most"),
        F.array_join(F.transform(letters, lambda x: x["code"]), "").alias("codes")).repartition(spread, "conv_id", "part")
    others = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in parts.schema if f.name != "codes")
    solved = parts.mapInArrow(_solve_parts, f"{others}, ways {WAYS}")
    whole = solved.groupBy("conv_id").agg(
        *[F.sum(c).alias(c) for c in COUNTS], F.min("least").alias("least"), F.max("most").alias("most"),
        F.array_sort(F.collect_list(F.struct("part", "ways"))).alias("parts"))
    others = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in whole.schema if f.name != "parts")
    paths = whole.mapInArrow(_join_parts, f"{others}, cost bigint, audit string, edits array<array<string>>")
    checkpoint_dir(turns.sparkSession)
    paths = paths.checkpoint()
    span = F.col("most").cast("decimal(20,0)") - F.col("least") + 1 - F.col("new_turns")
    conv_id = F.nullif("conv_id", F.lit(NO_ID)).alias("conv_id")
    report = paths.select(conv_id, F.coalesce(span, F.lit(0)).cast("long").alias("gaps"), *COUNTS[:4], "cost", "audit")
    here = F.get(F.get("edits", F.col("part")), (F.col("position") % PART).cast("int"))
    steps = (found.join(paths.select("conv_id", "edits"), "conv_id")
             .select("conv_id", "position", "role", "text", F.posexplode(F.split(here, "")).alias("step", "edit")).where("edit != 'D'"))
    edit = F.lower("edit")
    repaired = steps.select(conv_id, "position", "step",
                            F.when(edit == "u", "user").when(edit == "a", "assistant").otherwise(F.col("role")).alias("role"),
                            F.when(F.col("edit").isin("u", "a"), "").otherwise(F.col("text")).alias("text"))
    return report, repaired


def _digest_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the lines of each conversation, whose rows follow each other; one batch is held at a time."""
    current, digest = None, None
    names = ["conv_id", "sha256"]
    for batch in batches:
        done: list[tuple] = []
        for conv_id, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist(), strict=True):
            if digest is not None and conv_id == current:
                digest.update(b"\n" + line.encode())
            else:
                if digest is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = conv_id, hashlib.sha256(line.encode())
        yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in done], pa.int64()), pa.array([x[1] for x in done], pa.string())], names)
    if digest is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([digest.hexdigest()], pa.string())], names)


def digest_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's turns, written as ``role:text`` lines in their order."""
    lines = turns.select("conv_id", "position", "step", F.concat("role", F.lit(":"), "text").alias("line"))
    ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "position", "step").select("conv_id", "line")
    return ordered.mapInArrow(_digest_lines, "conv_id bigint, sha256 string")
