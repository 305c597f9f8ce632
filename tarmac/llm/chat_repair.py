"""Repair the structure of logged conversations with the cheapest edits.

A sound conversation is an optional system turn, then user and assistant turns
in alternation, ending with the assistant.  Turns are kept, given to the other
speaker, deleted, or inserted; a dynamic program over the turns finds the
cheapest way.  It keeps one list of edits for each speaker who may have spoken
last.  The lists share their beginnings as linked nodes, each with a rolling hash
of all edits up to it and links to the nodes 1, 2, 4, ... before it, so two lists
of equal cost are put in order by searching for their longest common beginning.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
SPEAKERS = {"u": b"user", "a": b"assistant"}
AFTER = {"": "su", "s": "u", "u": "a", "a": "u"}  # who may speak first, and after whom
_PRIME, _BASE = (1 << 61) - 1, 1_000_003
_WHITE = b" \t\n\v\f\r"


class Edits:
    """A list of edits: the last one, and links to the lists that it extends."""

    __slots__ = ("letter", "size", "code", "back")

    def __init__(self, before: Edits | None = None, letter: str = "") -> None:
        self.letter, self.size, self.code, self.back = letter, 0, 0, ()
        if before:
            self.size = before.size + 1
            self.code = (before.code * _BASE + ord(letter)) % _PRIME
            back = [before]
            while len(back[-1].back) >= len(back):
                back.append(back[-1].back[len(back) - 1])
            self.back = tuple(back)

    def first(self, size: int) -> Edits:
        """The list of the first ``size`` edits."""
        node = self
        while node.size > size:
            node = node.back[(node.size - size).bit_length() - 1]
        return node

    def __str__(self) -> str:
        letters, node = [], self
        while node.back:
            letters.append(node.letter)
            node = node.back[0]
        return "".join(reversed(letters))

    def same(self, other: Edits) -> bool:
        """Whether two lists of one length are equal, edit by edit until they share a node."""
        a, b = self, other
        while a is not b and a.size:
            if a.letter != b.letter:
                return False
            a, b = a.back[0], b.back[0]
        return True

    def __lt__(self, other: Edits) -> bool:
        """Order of the letters.  Hashes find the first difference; what they call equal is verified."""
        size = min(self.size, other.size)
        a, b = self.first(size), other.first(size)
        if a.code == b.code:
            return self.size < other.size if a.same(b) else str(self) < str(other)
        for step in reversed(range(len(a.back))):
            if step < len(a.back) and a.back[step].code != b.back[step].code:
                a, b = a.back[step], b.back[step]
        return a.letter < b.letter if a.back[0].same(b.back[0]) else str(self) < str(other)


class Repair:
    """Takes the turns of one conversation in order and holds its counts and cheapest repairs.

    Memory grows by a few linked nodes a turn.  Texts aren't kept: each repair
    carries the running hash of its turns.
    """

    def __init__(self) -> None:
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        self.first_turn = self.last_turn = None
        self.n_turns = 0
        self.initial: str | None = None
        # By who spoke last: cost, edits and hash of the repaired turns.
        self.ways = {"": (0, Edits(), hashlib.sha256())}
        self._insert()

    def add(self, turn: int | None, role: str, text: bytes, repeated: bool) -> None:
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn, self.n_turns = turn, self.n_turns + 1
        said, initial = text.rstrip(_WHITE), role[:1]
        fault = "blank" if not said else "duplicate" if repeated else "truncated" if said[-1:] not in b".!?" else None
        if fault:
            self.counts[fault] += 1
        if self.initial is not None and self.initial + initial not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.initial = initial
        extra = TRUNCATED_COST if fault == "truncated" else 0
        options = []
        for last, (cost, edits, _) in self.ways.items():
            options.append((cost + DELETE_COST, edits, DELETE, last, last, b""))
            if fault in ("blank", "duplicate"):
                continue
            for speaker in AFTER[last]:
                if speaker == initial:
                    options.append((cost + extra, edits, KEEP, last, speaker, role.encode()))
                elif speaker in SPEAKERS:
                    options.append((cost + extra + REROLE_COST, edits, REROLE, last, speaker, SPEAKERS[speaker]))
        before, self.ways = self.ways, {}
        self._choose(before, options, text)
        self._insert()

    def _insert(self) -> None:
        """Consider an inserted user turn, then an inserted assistant turn, where that is cheaper."""
        for speaker, name in SPEAKERS.items():
            options = [(c + INSERT_COST, e, INSERT, last, speaker, name) for last, (c, e, _) in self.ways.items() if speaker in AFTER[last]]
            self._choose(dict(self.ways), options, b"")

    def _choose(self, before: dict, options: list[tuple], text: bytes) -> None:
        """Keep the cheapest option for each last speaker, of equal ones the first in order of letters."""
        chosen = {}
        for cost, edits, letter, last, speaker, name in options:
            best = chosen.get(speaker) or self.ways.get(speaker)
            if best and best[0] < cost:
                continue
            edits = Edits(edits, letter)
            if not best or cost < best[0] or edits < best[1]:
                chosen[speaker] = (cost, edits, last, letter, name)
        for speaker, (cost, edits, last, letter, name) in chosen.items():
            digest = before[last][2]
            if letter != DELETE:
                digest = digest.copy()
                digest.update((b"\n" if last else b"") + name + b":" + text)
            self.ways[speaker] = (cost, edits, digest)

    def result(self) -> dict:
        cost, edits, digest = min((self.ways[last] for last in ("", "a") if last in self.ways), key=lambda way: way[:2])
        gaps = 0 if self.first_turn is None else self.last_turn - self.first_turn + 1 - self.n_turns
        return {"gaps": gaps, **self.counts, "cost": cost, "audit": str(edits), "repaired_sha256": digest.hexdigest()}


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``): its faults and its cheapest repair.

    Turns follow each other by ``turn``, nulls first, then by role and text; a null
    role or text counts as one space.  Columns:

    * ``gaps``: turn numbers missing between the first and the last;
    * ``blank``, ``duplicate``, ``truncated``: turns without text, said before in
      the same words by the same role, or ending without ``.``, ``!`` or ``?``;
      a turn counts once, under the first of these;
    * ``illegal``: neighbours whose roles can't follow each other;
    * ``cost``, ``audit``: the cheapest edits, one letter each: K keeps a turn, R
      gives it to the other speaker (1), D deletes it (2; blank and repeated turns
      must go), I inserts an empty one (5); a truncated turn that stays costs 5
      more.  Of equally cheap edits the first in alphabetical order counts;
    * ``repaired_sha256``: hash of the repaired turns, ``role:text`` on lines.

    Turns without a ``conv_id`` form one conversation.  Other columns are ignored,
    and an empty table gives none.  A conversation is read as a stream by one task,
    so a very long one needs time there but little memory.
    """
    space = F.lit(" ")
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    said = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    # Equal turns are found within the partitions of whole conversations, by a sort that can spill.
    rows = rows.repartition("conv_id").withColumn("repeated", F.row_number().over(said) > 1)
    rows = rows.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    id_type = rows.schema["conv_id"].dataType.simpleString()
    numbers = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = f"conv_id {id_type}, {', '.join(f'{n} long' for n in numbers)}, audit string, repaired_sha256 string"
    names = ["conv_id", *numbers, "audit", "repaired_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, repair, done, id_arrow = None, None, [], None

        def out() -> pa.RecordBatch:
            types = [id_arrow, *[pa.int64()] * len(numbers), pa.string(), pa.string()]
            return pa.RecordBatch.from_arrays([pa.array([r[n] for r in done], t) for n, t in zip(names, types)], names)

        for batch in batches:
            id_arrow = batch.column("conv_id").type
            texts = batch.column("text").cast(pa.binary())
            for conv, turn, role, text, repeated in zip(*(c.to_pylist() for c in (*batch.columns[:3], texts, batch.column("repeated")))):
                if repair is None or conv != current:
                    if repair:
                        done.append({"conv_id": current, **repair.result()})
                    current, repair = conv, Repair()
                repair.add(turn, role, text, repeated)
            if len(done) >= 1000:
                yield out()
                done = []
        if repair:
            done.append({"conv_id": current, **repair.result()})
            yield out()

    return rows.mapInArrow(run, schema)
