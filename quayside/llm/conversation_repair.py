"""Repairing the structure of conversations at the least cost.

Turns are kept, deleted, given another role or inserted until the roles read: perhaps a
system prompt, then user and assistant in turn.  The edits form a string, one letter
each; the cheapest string wins and the first in the alphabet breaks ties.

The search keeps one best string per state.  Strings share their beginnings as linked
nodes with ancestors at distances of powers of two and a rolling hash, so two of them are
compared by searching for their longest common beginning.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.tables import placed, saved, share_package

PRIME, BASE = (1 << 61) - 1, 1_000_003
KEEP, REROLE, DELETE, INSERT = "KRDI"
#: What the roles so far end with: nothing, a system prompt, a user's turn or an assistant's turn.
START, SYSTEM, USER, ASSISTANT = range(4)
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3
FOLLOWS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
INSERTS = [(START, USER), (SYSTEM, USER), (ASSISTANT, USER), (USER, ASSISTANT)]
#: Nodes after which the beginning that all states share is written out.
MOST_NODES = 100_000


class Strings:
    """Strings that grow letter by letter and share their beginnings; 0 is the empty one."""

    def __init__(self):
        self.letter, self.length, self.hash, self.up = [""], [0], [0], [[]]

    def add(self, parent: int, letter: str) -> int:
        up, k = [parent], 0
        while k < len(self.up[up[k]]):  # the ancestor 2 ** (k + 1) letters back
            up.append(self.up[up[k]][k])
            k += 1
        self.letter.append(letter)
        self.length.append(self.length[parent] + 1)
        self.hash.append((self.hash[parent] * BASE + ord(letter)) % PRIME)
        self.up.append(up)
        return len(self.letter) - 1

    def beginning(self, node: int, length: int) -> int:
        while self.length[node] > length:
            node = self.up[node][(self.length[node] - length).bit_length() - 1]
        return node

    def text(self, node: int, since: int = 0) -> str:
        letters = []
        while node != since:
            letters.append(self.letter[node])
            node = self.up[node][0]
        return "".join(reversed(letters))

    def equal(self, a: int, b: int) -> bool:
        """Whether two strings of one length are equal; equal hashes are verified."""
        if self.hash[a] != self.hash[b]:
            return False
        while a != b and self.letter[a] == self.letter[b]:
            a, b = self.up[a][0], self.up[b][0]
        return a == b

    def before(self, a: int, b: int) -> bool:
        length = min(self.length[a], self.length[b])
        x, y = self.beginning(a, length), self.beginning(b, length)
        if self.equal(x, y):
            return self.length[a] < self.length[b]
        for k in reversed(range(len(self.up[x]))):
            if k < len(self.up[x]) and self.hash[self.up[x][k]] != self.hash[self.up[y][k]]:
                x, y = self.up[x][k], self.up[y][k]
        if self.length[x] and self.equal(self.up[x][0], self.up[y][0]):
            return self.letter[x] < self.letter[y]
        return self.text(a) < self.text(b)  # two different beginnings had one hash


class Search:
    """The cheapest edits from one state to each other, fed turn by turn."""

    def __init__(self, state: int):
        self.strings, self.settled = Strings(), []
        self.best = self.with_inserts({state: (0, 0)})

    def choose(self, offers: dict[int, list[tuple[int, int, str]]]) -> dict[int, tuple[int, int]]:
        """The best of the offers ``(cost, node, letter)`` for each state; no letter: the node as it is."""
        best = {}
        for state, offered in offers.items():
            least = min(offered)[0]
            winner = None
            for cost, node, letter in offered:
                if cost == least:
                    node = self.strings.add(node, letter) if letter else node
                    winner = node if winner is None or self.strings.before(node, winner) else winner
            best[state] = least, winner
        return best

    def with_inserts(self, best: dict[int, tuple[int, int]]) -> dict[int, tuple[int, int]]:
        for target in (USER, ASSISTANT):  # more than two inserts in a row never pay
            offers = [(*best[target], "")] if target in best else []
            offers += [(best[state][0] + COSTS[INSERT], best[state][1], INSERT) for state, to in INSERTS if to == target and state in best]
            if offers:
                best = best | self.choose({target: offers})
        return best

    def feed(self, role: str, must_go: bool, truncated: bool) -> None:
        offers = {}
        for state, (cost, node) in self.best.items():
            offers.setdefault(state, []).append((cost + COSTS[DELETE], node, DELETE))
            if not must_go:
                cost += TRUNCATED_COST * truncated
                if state in FOLLOWS.get(role, {}):
                    offers.setdefault(FOLLOWS[role][state], []).append((cost, node, KEEP))
                offers.setdefault(ASSISTANT if state == USER else USER, []).append((cost + COSTS[REROLE], node, REROLE))
        self.best = self.with_inserts(self.choose(offers))
        if len(self.strings.letter) > MOST_NODES:
            self.settle()

    def settle(self) -> None:
        """Writes out the beginning that all strings share and drops its nodes."""
        old, nodes = self.strings, [node for _, node in self.best.values()]
        length = min(old.length[node] for node in nodes)
        shared = {old.beginning(node, length) for node in nodes}
        while len(shared) > 1:
            shared = {old.up[node][0] for node in shared}
        base = shared.pop()
        self.settled.append(old.text(base))
        self.strings, moved = Strings(), {base: 0}
        for node in nodes:
            way = []
            while node not in moved:
                way.append(node)
                node = old.up[node][0]
            for node in reversed(way):
                moved[node] = self.strings.add(moved[old.up[node][0]], old.letter[node])
        self.best = {state: (cost, moved[node]) for state, (cost, node) in self.best.items()}

    def results(self) -> dict[int, tuple[int, str]]:
        head = "".join(self.settled)
        return {state: (cost, head + self.strings.text(node)) for state, (cost, node) in self.best.items()}


def finished(best: dict[int, tuple[int, str]]) -> tuple[int, str]:
    """A repaired conversation is empty or ends with the assistant."""
    return min(best[state] for state in (START, ASSISTANT) if state in best)


PIECES = "conv_id string, split boolean, part int, state int, final int, edits string, cost long, first string, last string, illegal long"
COLUMNS = [field.split()[0] for field in PIECES.split(", ")]


def search_pieces(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The cheapest edits of the turns of each conversation, which arrive in order.

    ``split`` conversations go on in other parts: their piece is searched from every state.
    """
    def closed() -> list[tuple]:
        if not split:
            cost, edits = finished(searches[START].results())
            return [(name, split, part, START, START, edits, cost, first, last, illegal)]
        return [(name, split, part, state, final, edits, cost, first, last, illegal)
                for state, search in searches.items() for final, (cost, edits) in search.results().items()]

    key = None
    for frame in frames:
        rows = []
        for name_, part_, split_, role, must_go, truncated in frame[
                ["conv_id", "part", "split", "initial", "must_go", "truncated"]].itertuples(index=False):
            if (name_, part_) != key:
                if key:
                    rows += closed()
                key, name, part, split, first, last, illegal = (name_, part_), name_, part_, split_, role, None, 0
                searches = {state: Search(state) for state in (range(4) if split else (START,))}
            illegal += last is not None and last + role not in ("su", "ua", "au")
            last = role
            for search in searches.values():
                search.feed(role, must_go, truncated)
        yield pd.DataFrame(rows, columns=COLUMNS)
    if key:
        yield pd.DataFrame(closed(), columns=COLUMNS)


def join_pieces(frame: pd.DataFrame) -> pd.DataFrame:
    """One row of the pieces of a conversation that spans several parts."""
    best, illegal, last = {START: (0, "")}, 0, None
    for _, piece in frame.groupby("part"):
        offers = {}
        for row in piece.itertuples():
            if row.state in best:
                cost, edits = best[row.state]
                offers.setdefault(row.final, []).append((cost + row.cost, edits + row.edits))
        best = {state: min(offered) for state, offered in offers.items()}
        illegal += int(row.illegal) + (last is not None and last + row.first not in ("su", "ua", "au"))
        last = row.last
    cost, edits = finished(best)
    return pd.DataFrame([(frame["conv_id"].iloc[0], edits, cost, illegal)], columns=["conv_id", "edits", "cost", "illegal"])


def said_keys() -> list[Column]:
    """128 bits of what a turn says."""
    return [F.xxhash64("role", "text").alias("said"), F.xxhash64(F.lit(1), "role", "text").alias("said_too")]


def marked_turns(turns: DataFrame) -> DataFrame:
    """``turns`` without texts: each one's place in the conversation, its first fault and a key of what it says."""
    end = F.right(F.rtrim("text", F.lit(" \t\n\v\f\r")), F.lit(1))
    rows = placed(turns.select("conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), end.alias("end"),
                               F.coalesce(F.col("turn").cast("long"), F.lit(-1 << 63)).alias("number"), *said_keys()),
                  "conv_id", "number", "said", "said_too")
    # The first of equal turns is found by its unique row, so a text that fills a conversation is no hot key.
    firsts = rows.groupBy("conv_id", "said", "said_too").agg(F.min("row").alias("row")).select("row", F.lit(True).alias("is_first"))
    fault = (F.when(F.col("end") == "", "blank").when(F.isnull("is_first"), "duplicate")
             .when(~F.col("end").isin(".", "!", "?"), "truncated"))
    return saved(rows.join(firsts, "row", "left").select(
        "conv_id", "part", "row", "place", "turn", "initial", "said", "said_too", fault.alias("fault")))


def cheapest_edits(marked: DataFrame) -> DataFrame:
    """``conv_id, edits, cost, illegal`` of ``marked_turns``."""
    share_package(marked.sparkSession)
    spans = marked.groupBy("conv_id").agg(F.min("part").alias("low"), F.max("part").alias("high"))
    split = F.broadcast(spans.where("low < high").select("conv_id", F.lit(True).alias("split")))  # fewer than there are parts
    ready = marked.join(split, "conv_id", "left").select(
        "conv_id", "part", "row", F.coalesce("split", F.lit(False)).alias("split"), "initial",
        F.coalesce(F.col("fault").isin("blank", "duplicate"), F.lit(False)).alias("must_go"),
        F.coalesce(F.col("fault") == "truncated", F.lit(False)).alias("truncated"))
    tasks = int(marked.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # few bytes, but much work
    pieces = saved(ready.repartition(tasks, "part").sortWithinPartitions("row").mapInPandas(search_pieces, PIECES))
    joined = pieces.where("split").groupBy("conv_id").applyInPandas(
        join_pieces, "conv_id string, edits string, cost long, illegal long")
    return saved(pieces.where("not split").select("conv_id", "edits", "cost", "illegal").unionByName(joined))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Two tables for ``turns(conv_id, turn, role, text)``: a report and the repaired turns.

    The report has a row per conversation: ``conv_id, gaps, blank, duplicate, truncated,
    illegal, cost, edits``.  ``gaps`` counts the numbers missing between the least and the largest turn,
    the next three the turns by their first fault: no text, said before in the conversation, or
    no ``.``, ``!`` or ``?`` at the end.  ``illegal`` counts neighbours whose roles do not follow each other.

    ``edits`` has a letter per edit: K keeps a turn, R makes it the user's or assistant's (cost 3),
    D deletes it (4; blank and repeated turns must go), I inserts an empty one (3). A truncated
    turn that stays costs 3 more.

    The repaired turns are ``conv_id, place, role, text, edit``, with places from 0.

    Turns are taken by number, null first, and with one number in an order that depends on
    their contents alone.  A null or empty role or text counts as one space. Rows without a conversation id are left out.
    """
    kind = turns.schema["conv_id"].dataType
    turns = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("string").alias("conv_id"), "turn",
        *(F.when(F.col(name) != "", F.col(name)).otherwise(" ").alias(name) for name in ("role", "text")))
    marked = marked_turns(turns)
    edits = cheapest_edits(marked)
    count = {fault: F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")}
    missing = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    faults = marked.groupBy("conv_id").agg(F.coalesce(missing, F.lit(0)).cast("long").alias("gaps"), *count.values())
    report = faults.join(edits, "conv_id").select(
        F.col("conv_id").cast(kind).alias("conv_id"), "gaps", *count, "illegal", "cost", "edits")
    return report, repaired_turns(turns, marked, edits).withColumn("conv_id", F.col("conv_id").cast(kind))


def edited_places(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row for each turn after the edits: its place, the place it had, and its role if that is new."""
    for frame in frames:
        found, held = [], 0
        for name, edits in zip(frame["conv_id"], frame["edits"]):
            letters = np.frombuffer(edits.encode(), "S1")
            source = np.cumsum(letters != b"I") - 1
            stays = letters != b"D"
            letters, source = letters[stays], source[stays]
            place = np.arange(len(letters))
            roles = np.where((place - len(letters) % 2) % 2, "assistant", "user")  # an odd one is a system prompt
            found.append((np.full(len(letters), name, object), place, np.where(letters == b"I", -1, source), roles, letters))
            held += len(letters)
            if held > 100_000:
                yield from as_frames(found)
                found, held = [], 0
        yield from as_frames(found)


def as_frames(found: list[tuple[np.ndarray, ...]], rows: int = 100_000) -> Iterator[pd.DataFrame]:
    if found:
        name, place, source, roles, letters = map(np.concatenate, zip(*found))
        for part in (slice(start, start + rows) for start in range(0, len(name), rows)):
            yield pd.DataFrame({"conv_id": name[part], "place": place[part], "source": source[part],
                                "new_role": np.where(letters[part] == b"K", None, roles[part].astype(object)), "edit": letters[part].astype(str)})


def repaired_turns(turns: DataFrame, marked: DataFrame, edits: DataFrame) -> DataFrame:
    """``conv_id, place, role, text, edit``. Of equal turns only one stays, so what a turn says finds its text again."""
    places = edits.mapInPandas(edited_places, "conv_id string, place long, source long, new_role string, edit string")
    said = ["conv_id", "said", "said_too"]
    found = places.where("source >= 0").join(marked.select(*said, F.col("place").alias("source")), ["conv_id", "source"])
    spoken = (turns.select("conv_id", "role", "text", *said_keys()).groupBy(*said).agg(F.first("role").alias("role"), F.first("text").alias("text")))
    stayed = found.join(spoken, said).select("conv_id", "place", F.coalesce("new_role", "role").alias("role"), "text", "edit")
    return stayed.unionByName(places.where("source < 0").select(
        "conv_id", "place", F.col("new_role").alias("role"), F.lit("").alias("text"), "edit"))
