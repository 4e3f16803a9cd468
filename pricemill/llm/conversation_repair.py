"""Repair conversations whose turns are out of order, doubled, blank or cut off.

A repaired conversation is an optional system turn and then pairs of user and
assistant turns.  Rows are kept, given another role, deleted or put in, at the
least total cost.  The cheapest edits come from min-plus matrices over four
states (nothing yet, after a system, a user or an assistant turn): an entry holds
the least cost from one state to another and the edits that cost it.

Conversations are alike in their roles and faults, so the work is shared:

1. Each row becomes one letter for its role and fault, and each conversation one
   string.  Rows are range-partitioned by conversation and turn, so a long
   conversation is written in pieces by several tasks.
2. Re-Pair finds a grammar for all strings: the most frequent neighbouring
   letters get a new letter, round after round.
3. Each rule's matrix is the product of its two parts' matrices.  Its edits are
   ropes, which refer to those of the parts instead of copying them.
4. A conversation is the product of the few letters that its string packs into.

The edits then meet the rows in order, one row at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..runtime import new_work_dir

KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5
ROLES = ("system", "user", "assistant")
FAULTS = ("none", "truncated", "blank", "duplicate")
_SPACE = " \t\n\x0b\x0c\r"

# The state after a role's turn by the state before it: 0 nothing yet, 1 to 3 after ROLES.
_NEXT = {(0, 0): 1, (0, 1): 2, (1, 1): 2, (2, 2): 3, (3, 1): 2}
_STATES, _ENDS = range(4), (0, 3)

# Re-Pair: rounds over the strings, and pairs that get a letter in one round.  They
# set how well strings pack, never the result.
ROUNDS, PAIRS = 10, 32
_FIRST_LETTER, _FIRST_RULE = ord("A"), 0x100

Rope = str | tuple  # a text, or the two ropes it is made of
Matrix = list[list[tuple[int, Rope] | None]]


def written(rope: Rope) -> str:
    parts, todo = [], [rope]
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            parts.append(part)
        else:
            todo += (part[1], part[0])
    return "".join(parts)


def _better(one, two):
    """The cheaper of two entries; of equal ones that with the smaller text."""
    if one is None or two is None:
        return one or two
    if one[0] != two[0]:
        return min(one, two, key=lambda entry: entry[0])
    return min(one, two, key=lambda entry: written(entry[1]))


def product(left: Matrix, right: Matrix) -> Matrix:
    """The best way from each state to each other one over both parts."""
    return [
        [
            reduce(_better, ((a[0] + b[0], (a[1], b[1])) for a, row in zip(start, right) if a and (b := row[end])), None)
            for end in _STATES
        ]
        for start in left
    ]


def _step(role: int, fault: str) -> Matrix:
    """Every edit of one row; ``role`` 3 stands for any role but the known ones."""
    matrix: Matrix = [[None] * 4 for _ in _STATES]
    for state in _STATES:
        matrix[state][state] = (DELETE, "D")
        if fault in ("blank", "duplicate"):
            continue
        extra = CUT_OFF if fault == "truncated" else 0
        for new, cost, edit in ((role, KEEP, "K"), (1, REROLE, "R"), (2, REROLE, "R")):
            if end := _NEXT.get((state, new)):
                matrix[state][end] = _better(matrix[state][end], (cost + extra, edit))
    return matrix


def _insertions() -> Matrix:
    """No new turn, one or two: two lead from any state to any that can be reached."""
    one: Matrix = [[(0, "") if i == k else None for k in _STATES] for i in _STATES]
    for (state, role), end in _NEXT.items():
        if role:
            one[state][end] = (INSERT, "I")
    return product(one, one)


def letter(role: Column, fault: Column) -> Column:
    """One letter for the role's initial and the fault's number."""
    at = F.when(role.startswith("s"), 0).when(role.startswith("u"), 1).when(role.startswith("a"), 2).otherwise(3)
    return (at * len(FAULTS) + fault + _FIRST_LETTER).cast("int")


def _marked(rows: DataFrame) -> DataFrame:
    """``conv_id, turn, role, said, letter`` of every row; ``said`` stands for role and text."""
    body = F.rtrim(F.col("text"), F.lit(_SPACE))
    ended = body.endswith(".") | body.endswith("!") | body.endswith("?")
    small = rows.select("conv_id", "turn", "role", _said().alias("said"), (body == "").alias("blank"), ended.alias("ended"))
    earlier = Window.partitionBy("conv_id", "said").orderBy(F.asc_nulls_first("turn"))
    fault = (
        F.when(F.col("blank"), 2).when(F.row_number().over(earlier) > 1, 3).when(~F.col("ended"), 1).otherwise(0)
    )
    return small.select("conv_id", "turn", "role", "said", letter(F.col("role"), fault).alias("letter"))


def _said() -> Column:
    return F.xxhash64("role", "text")


def _order() -> list[Column]:
    return [F.asc_nulls_first("turn"), F.asc("role"), F.asc("said")]


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The letters of each run of rows of one conversation, also over several batches."""
    held, letters = None, []

    def piece() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([held, pa.array(["".join(letters)])], ["conv_id", "letters"])

    for batch in batches:
        if not batch.num_rows:
            continue
        runs = pc.run_end_encode(batch.column("conv_id"))
        text = batch.column("letter").to_numpy().astype(np.uint8).tobytes().decode("ascii")
        start = 0
        for i, end in enumerate(runs.run_ends.to_pylist()):
            name = runs.values.slice(i, 1)
            if held is None or not name.equals(held):
                if held is not None:
                    yield piece()
                held, letters = name, []
            letters.append(text[start:end])
            start = end
    if held is not None:
        yield piece()


def _strings(marked: DataFrame) -> DataFrame:
    """``conv_id, letters``: all rows of each conversation in order.

    Only the pieces of a conversation meet in one task, one for each task that
    held some of it.
    """
    kind = marked.schema["conv_id"].dataType.simpleString()
    pieces = (
        marked.repartitionByRange("conv_id", *_order())
        .sortWithinPartitions("conv_id", *_order())
        .select("conv_id", "letter")
        .mapInArrow(_pieces, f"conv_id {kind}, letters string")
        .withColumn("part", F.spark_partition_id())
    )
    joined = F.array_sort(F.collect_list(F.struct("part", "letters")))
    return pieces.groupBy("conv_id").agg(joined.alias("parts")).select(
        "conv_id", F.array_join(F.col("parts.letters"), "").alias("letters")
    )


def learn_grammar(strings: DataFrame, rounds: int = ROUNDS, pairs: int = PAIRS) -> list[tuple[str, str]]:
    """Re-Pair rules (two letters, their new letter), the parts of a rule before it.

    A round counts neighbouring letters over all strings and gives a letter to the
    most frequent pairs.  A pair that shares a letter with a more frequent one
    waits for the next round, when its count is right.
    """
    rules: list[tuple[str, str]] = []
    packed = strings.groupBy("letters").agg(F.count("*").alias("n"))
    at = F.sequence(F.lit(1), F.char_length("letters") - 1)
    for _ in range(rounds):
        neighbours = F.transform(at, lambda i: F.substring("letters", i, F.lit(2)))
        counted = (
            packed.where(F.char_length("letters") > 1)
            .select(F.explode(neighbours).alias("pair"), "n")
            .groupBy("pair")
            .agg(F.sum("n").alias("n"))
            .where("n > 1")
            .orderBy(F.desc("n"), "pair")
            .limit(pairs)
            .collect()
        )
        taken: set[str] = set()
        new = []
        for row in counted:
            if taken.isdisjoint(row.pair):
                taken.update(row.pair)
                new.append((row.pair, chr(_FIRST_RULE + len(rules) + len(new))))
        if not new:
            break
        rules += new
        for pair, name in new:
            packed = packed.withColumn("letters", F.replace("letters", F.lit(pair), F.lit(name)))
    return rules


def matrices(rules: list[tuple[str, str]]) -> dict[str, Matrix]:
    """The matrix of every letter, from the single rows up to the longest rules."""
    before, found = _insertions(), {}
    for role in range(len(ROLES) + 1):
        for number, fault in enumerate(FAULTS):
            found[chr(_FIRST_LETTER + role * len(FAULTS) + number)] = product(before, _step(role, fault))
    for pair, name in rules:
        found[name] = product(found[pair[0]], found[pair[1]])
    return found


def _solver(rules: list[tuple[str, str]]):
    """A function from a conversation's letters to its least cost and edits."""
    known, after = matrices(rules), _insertions()

    @lru_cache(maxsize=1 << 14)
    def solve(letters: str) -> tuple[int, str]:
        for pair, name in rules:
            letters = letters.replace(pair, name)
        parts = [known[x] for x in letters]
        # Neighbours first: each edit is compared as often as the product is deep.
        while len(parts) > 1:
            parts = [product(*parts[i : i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
        whole = product(parts[0], after) if parts else after
        cost, edits = reduce(_better, (whole[0][end] for end in _ENDS))
        return cost, written(edits)

    return solve


def _report(rules: list[tuple[str, str]]):
    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        solve = _solver(rules)
        for batch in batches:
            rows = []
            for letters in batch.column("letters").to_pylist():
                codes = np.frombuffer(letters.encode("ascii"), np.uint8) - _FIRST_LETTER
                role, fault = codes // len(FAULTS), np.bincount(codes % len(FAULTS), minlength=len(FAULTS))
                one, two = role[:-1], role[1:]
                fits = ((one == 0) & (two == 1)) | ((one == 1) & (two == 2)) | ((one == 2) & (two == 1))
                rows.append((int(fault[2]), int(fault[3]), int(fault[1]), int((~fits).sum()), *solve(letters)))
            columns = list(zip(*rows)) or [()] * 6
            kinds = [pa.int64()] * 5 + [pa.string()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                ["conv_id", "blank", "duplicate", "truncated", "illegal", "cost", "audit"],
            )

    return report


def _clean(rows: DataFrame) -> DataFrame:
    """The four columns that count; a missing role or text is one space."""
    return rows.select(
        "conv_id", "turn", *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text"))
    )


def plan_repairs(rows: DataFrame) -> DataFrame:
    """One row per conversation of ``rows`` (``conv_id, turn, role, text``).

    - ``gaps``: turn numbers missing between the first and the last
    - ``blank, duplicate, truncated``: rows by their first fault: no text but white
      space, the role and text of an earlier row, no ``.``, ``!`` or ``?`` at the end
    - ``illegal``: neighbouring rows whose roles may not follow each other
    - ``cost, audit``: the cheapest edits in order, ``K``\\ eep, ``R``\\ erole,
      ``D``\\ elete and ``I``\\ nsert; of equally cheap ones the smallest text

    Rows count in the order of their turns, those without a turn first; rows of
    one turn by role, then by a hash of the text.  Roles are told by their first
    letter.  Rows without a ``conv_id`` are one conversation.  Other columns are
    not read, and an empty table gives no row.  The result is stored in the
    session's shared folder.
    """
    spark, work = rows.sparkSession, new_work_dir(rows.sparkSession, "conversations")
    rows = _clean(rows)
    _strings(_marked(rows)).write.parquet(f"{work}/strings")
    strings = spark.read.parquet(f"{work}/strings")
    kind = strings.schema["conv_id"].dataType.simpleString()
    edits = strings.mapInArrow(
        _report(learn_grammar(strings)),
        f"conv_id {kind}, blank long, duplicate long, truncated long, illegal long, cost long, audit string",
    )
    spread = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    turns = rows.groupBy(F.col("conv_id").alias("of")).agg(F.coalesce(spread, F.lit(0)).cast("long").alias("gaps"))
    edits.join(turns, F.col("conv_id").eqNullSafe(F.col("of"))).drop("of").write.parquet(f"{work}/plan")
    return spark.read.parquet(f"{work}/plan")


class _Repair:
    """Walks through one conversation's edits as its rows come by."""

    def __init__(self, audit: str):
        self.audit, self.at, self.position, self.last = audit, 0, 0, ""

    def _say(self, edit: str, role: str, text: str) -> tuple[int, str, str, str]:
        self.position, self.last = self.position + 1, role[:1]
        return self.position, edit, role, text

    def _due(self) -> str:
        return "assistant" if self.last == "u" else "user"

    def added(self) -> Iterator[tuple[int, str, str, str]]:
        while self.audit[self.at : self.at + 1] == "I":
            self.at += 1
            yield self._say("I", self._due(), "")

    def row(self, role: str, text: str) -> Iterator[tuple[int, str, str, str]]:
        yield from self.added()
        edit = self.audit[self.at]
        self.at += 1
        if edit != "D":
            yield self._say(edit, role if edit == "K" else self._due(), text)


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream rows sorted by conversation: first its edits, then its turns."""
    repair, name, kind = None, None, None

    def out(ids: list, rows: list) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * 4
        kinds = (pa.int64(), pa.string(), pa.string(), pa.string())
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, kind), *(pa.array(c, k) for c, k in zip(columns, kinds))],
            ["conv_id", "position", "edit", "role", "text"],
        )

    for batch in batches:
        kind, ids, rows = batch.schema.field("conv_id").type, [], []
        for conv_id, audit, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text"))):
            if audit is not None:
                new = list(repair.added()) if repair else []
                ids += [name] * len(new)
                rows += new
                repair, name = _Repair(audit), conv_id
            else:
                new = list(repair.row(role, text))
                ids += [conv_id] * len(new)
                rows += new
        yield out(ids, rows)
    if repair:
        rows = list(repair.added())
        yield out([name] * len(rows), rows)


def apply_repairs(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """The repaired turns: ``conv_id, position, edit, role, text``.

    ``plan`` is what :func:`plan_repairs` returned for the same ``rows``.  A
    conversation's turns stand together and in order, from ``position`` 1 on.
    They stream through one task and are never held at once.
    """
    none = F.lit(None).cast("string")
    no_turn = F.lit(None).cast(rows.schema["turn"].dataType)
    edits = plan.select(
        "conv_id", no_turn.alias("turn"), none.alias("role"), none.alias("text"), F.lit(0).cast("long").alias("said"), "audit"
    )
    turns = _clean(rows).select("conv_id", "turn", "role", "text", _said().alias("said"), none.alias("audit"))
    kind = plan.schema["conv_id"].dataType.simpleString()
    return (
        edits.union(turns)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.asc_nulls_last("audit"), *_order())
        .select("conv_id", "audit", "role", "text")
        .mapInArrow(_apply, f"conv_id {kind}, position long, edit string, role string, text string")
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, name, kind = None, None, None
    for batch in batches:
        kind, done = batch.schema.field("conv_id").type, []
        for conv_id, position, role, text in zip(
            *(batch.column(c).to_pylist() for c in ("conv_id", "position", "role", "text"))
        ):
            if position == 1:
                if held:
                    done.append((name, held.hexdigest()))
                held, name = sha256(), conv_id
            else:
                held.update(b"\n")
            held.update(f"{role}:{text}".encode())
        yield _named(done, kind)
    if held:
        yield _named([(name, held.hexdigest())], kind)


def _named(done: list, kind: pa.DataType) -> pa.RecordBatch:
    ids, digests = zip(*done) if done else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(digests, pa.string())], ["conv_id", "sha256"])


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of each conversation written as ``role:text`` lines.

    Reads what :func:`apply_repairs` returned, in its own tasks and order.  A
    conversation without turns gives no row.
    """
    kind = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.mapInArrow(_digests, f"conv_id {kind}, sha256 string")
