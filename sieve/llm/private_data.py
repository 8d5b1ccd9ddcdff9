"""Personal data in texts: fixed formats, and identifiers found by their context.

E-mail addresses, IP addresses, card and phone numbers in their usual formats
are found by patterns. They are also the seeds of a search for identifiers in
other formats:

1. Seeds and all other number-like or address-like words are noted with the
   words around them, such as ``call me at _``.
2. Contexts and identifiers form a graph. A context is as trustworthy for a
   kind as the identifiers seen in it; an identifier inherits the trust of its
   best context, and then counts in all contexts that it appears in.
3. After a few rounds, every occurrence of an identifier that a trusted context
   vouches for is marked.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sieve.llm.staging import materialize

# Order in which kinds are listed where they start together.
KINDS = ("email", "ip", "card", "phone")

# What a context must reach. With one doubtful identifier assumed beside those
# seen, a context needs nine known ones and no other to be trusted at 0.9.
TRUSTED = 0.9
ROUNDS = 3

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
TELLING = re.compile(r"[0-9@]")
PUNCTUATION = ".,;:!?'\"()[]{}<>#%&*$|="

# An identifier in another format: 5 to 64 characters with an @ or four digits.
IDENTIFIER_LENGTH = range(5, 65)
IDENTIFIER_DIGITS = 4
# Characters before and after an identifier in which its context words lie.
CONTEXT_WIDTH = 64

MENTION_TYPE = "array<struct<kind:string,start:int,end:int,entity:string,contexts:array<string>>>"


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost non-overlapping addresses, found from their @ so that a long
    text without one is passed over at once."""
    done, at = 0, text.find("@")
    while at >= 0:
        domain = DOMAIN.match(text, at)
        if domain:
            start = at
            while start > done and not NOT_LOCAL.match(text, start - 1):
                start -= 1
            if start < at:
                yield start, domain.end()
                done = domain.end()
        at = text.find("@", max(at + 1, done))


def passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def known_formats(text: str) -> list[tuple[int, int, int]]:
    """start, kind (position in ``KINDS``) and end of all that has a known
    format, in that order. A match that fails its check is dropped whole."""
    found = [(start, 0, end) for start, end in emails(text)]
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text)
              if all(len(p) <= 3 and int(p or 0) <= 255 for p in (q.lstrip("0") for q in m.group().split(".")))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = _digits(m.group())
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(_digits(m.group())) <= 15]
    return sorted(found)


def other_identifiers(text: str, known: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """Words that may be identifiers and touch nothing of a known format."""
    taken, k, reach = known, 0, -1
    for word in WORD.finditer(text):
        if not TELLING.search(text, word.start(), word.end()):
            continue
        token = word.group()
        start = word.start() + len(token) - len(token.lstrip(PUNCTUATION))
        end = word.start() + len(token.rstrip(PUNCTUATION))
        while k < len(taken) and taken[k][0] < end:
            reach = max(reach, taken[k][2])
            k += 1
        token = text[start:end]
        if (reach <= start and len(token) in IDENTIFIER_LENGTH
                and ("@" in token or sum(c in "0123456789" for c in token) >= IDENTIFIER_DIGITS)):
            yield start, end


def contexts(text: str, start: int, end: int) -> list[str]:
    """The two words before, and the words on both sides, in lower case."""
    before = text[max(0, start - CONTEXT_WIDTH):start].lower().split()[-2:]
    after = text[end:end + CONTEXT_WIDTH].lower().split()[:1]
    found = []
    if len(before) == 2:
        found.append(f"{before[0]} {before[1]} _")
    if before and after:
        found.append(f"{before[-1]} _ {after[0]}")
    return found


def mentions(text: str | None) -> list[dict]:
    """Everything of a known format, and other possible identifiers (``kind``
    null), with what they read and their contexts."""
    text = text or ""
    known = known_formats(text)
    spans = [(KINDS[kind], start, end) for start, kind, end in known]
    spans += [(None, start, end) for start, end in other_identifiers(text, known)]
    return [{"kind": kind, "start": start, "end": end, "entity": text[start:end].lower(),
             "contexts": contexts(text, start, end)} for kind, start, end in spans]


def _mention_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("entity", pa.string()),
                      ("contexts", pa.list_(pa.string()))])
    for batch in batches:
        found = pa.array([mentions(text.as_py()) for text in batch.column(1)], pa.list_(kind))
        yield pa.RecordBatch.from_arrays([batch.column(0), found], ["id", "mentions"])


def trusted_identifiers(seen: DataFrame, trusted: float = TRUSTED, rounds: int = ROUNDS) -> DataFrame:
    """``entity, kind`` of the identifiers in other formats that contexts vouch for.

    ``seen`` has ``kind`` (null for other formats), ``entity`` and ``context``,
    a row per occurrence. An entity counts once per context.
    """
    links = seen.groupBy("context", "entity").agg(F.max("kind").alias("kind"))
    # With one doubtful entity added, fewer than this can't reach the threshold.
    least = trusted / (1 - trusted) - 1e-9
    sizes = links.groupBy("context").agg(F.count(F.lit(1)).alias("entities")).where(F.col("entities") >= least)
    links = materialize(links.join(sizes, "context"), "context-links")
    seeds = links.where("kind is not null").select("entity", "kind").distinct().withColumn("trust", F.lit(1.0))
    unknown = links.where("kind is null").select("context", "entity")
    found = None
    for _ in range(rounds):
        believed = seeds if found is None else seeds.unionByName(found)
        rated = (links.drop("kind").join(believed, "entity")
                 .groupBy("context", "kind").agg((F.sum("trust") / (F.first("entities") + 1)).alias("trust"))
                 .where(F.col("trust") >= trusted))
        best = (unknown.join(rated, "context").join(seeds.select("entity"), "entity", "left_anti")
                .groupBy("entity").agg(F.max(F.struct("trust", "kind")).alias("best"))
                .select("entity", "best.kind", "best.trust"))
        found = materialize(best, "trusted-identifiers")
    return found.select("entity", "kind")


def find_private_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      trusted: float = TRUSTED, rounds: int = ROUNDS) -> DataFrame:
    """One row per row of ``docs``: its id, ``known`` and ``spans``.

    Both are arrays of ``start, kind, end`` in code points (end exclusive) by
    start, then kind. ``known`` holds what has a known format, ``spans`` also
    the identifiers found by context. Null and empty texts have none, repeated
    rows and ids are rows of their own, an empty table gives no rows.
    """
    held = materialize(
        docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
        .mapInArrow(_mention_batches, f"id {docs.schema[id_column].dataType.simpleString()}, mentions {MENTION_TYPE}")
        .withColumn("row", F.monotonically_increasing_id()), "mentions")
    each = held.select("row", F.explode("mentions").alias("m")).select("row", "m.*")
    found = trusted_identifiers(each.select("kind", "entity", F.explode("contexts").alias("context")), trusted, rounds)
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int")
    added = (each.where("kind is null").drop("kind").join(found, "entity")
             .groupBy("row").agg(F.collect_list(F.struct("start", rank.alias("rank"), "kind", "end")).alias("added")))

    def ranked(m):
        return F.struct(m["start"].alias("start"), F.array_position(F.array(*map(F.lit, KINDS)), m["kind"]).cast("int").alias("rank"),
                        m["kind"].alias("kind"), m["end"].alias("end"))

    def in_order(spans):
        return F.transform(F.array_sort(spans), lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"),
                                                                   s["end"].alias("end")))

    known = F.transform(F.filter("mentions", lambda m: m["kind"].isNotNull()), ranked)
    return (held.select("row", "id", known.alias("known")).join(added, "row", "left")
            .select(F.col("id").alias(id_column), in_order(F.col("known")).alias("known"),
                    in_order(F.when(F.col("added").isNull(), F.col("known")).otherwise(F.concat("known", "added"))).alias("spans")))
