"""Recognise licence texts by the digest of their canonical form.

Two copies of a licence differ in case, punctuation, line breaks, copyright
lines and spelling ("licence", "license"). The canonical form removes these
differences, so equal licences have equal digests and one hash join finds
them. Both the entire text of a document and each of its lines are looked up:
a text may be a licence, or carry a one-line licence notice.
"""

from __future__ import annotations

import json
import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.llm.texts import column

#: Spellings that count as the same in a licence, after lower-casing. Words that may be broken after a hyphen are
#: taken as two, so that it does not matter where a line ends.
EQUIVALENT = (
    ("licence", "license"), ("sublicense", "sub license"), ("acknowledgement", "acknowledgment"),
    ("authorisation", "authorization"), ("authorised", "authorized"), ("organisation", "organization"),
    ("favour", "favor"), ("noncommercial", "non commercial"), ("noninfringement", "non infringement"), ("https:", "http:"),
)

#: A line that states a copyright: a sign, year, placeholder or name follows. Lines of a licence may begin with the
#: word too, or with "(c)" as the third item of a list.
STATEMENT = (
    r"(?im)^[^\w\n]*(?:(?:\(c\)[ \t]*)?copyright(?:[ \t]+by)?[ \t:,]*(?:\(c\)|©|[<\[{]|\d{4})"
    r"|(?-i:Copyright(?: by)? (?:the )?(?!Holder|Owner|Notice|Licen|Law|Act\b|Treaty|Statement|Right)\p{Lu}\p{L}*)"
    r"|\(c\)[ \t,]*(?:[<\[{]|\d{4})|©|all rights reserved[^\w\n]*$)[^\n]*$"
)


def canonical_lines(text: Column) -> Column:
    """The lines of a text in canonical form: lower case, words only, no copyright statements."""
    text = F.regexp_replace(text, STATEMENT, "")
    text = F.lower(text)
    for other, common in EQUIVALENT:
        text = F.replace(text, F.lit(other), F.lit(common))
    text = F.regexp_replace(text, r"copyright(\s+)owner", "copyright$1holder")
    text = F.regexp_replace(text, r"[^a-z0-9\u0080-￿\n]+", " ")
    return F.filter(F.transform(F.split(text, "\n"), lambda line: F.trim(line)), lambda line: line != "")


def digests(text: Column) -> Column:
    """Digest of the entire text first, then that of each line, if there are several."""
    lines = canonical_lines(text)
    return F.transform(
        F.concat(F.array(F.array_join(lines, " ")), F.when(F.size(lines) > 1, lines).otherwise(F.array())),
        lambda unit: F.sha2(unit, 256),
    )


def _forms(text: str, titles: list[str]) -> list[str]:
    """A licence as it is found: with any of its titles or none, list items numbered or not, with its terms alone."""
    title, _, rest = text.partition("\n")
    body = rest if title in titles else text
    forms = [text, *[f"{t}\n{body}" for t in titles], body]
    if titles:
        forms += [re.sub(r"(?m)^\d\. ", "* ", form) for form in forms]
    terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
    return list(dict.fromkeys([*forms, terms + end, terms]))


def known_licenses(spark: SparkSession, folder: Path = Path(__file__).with_name("licenses")) -> DataFrame:
    """``license`` and ``text`` of the licences and notices that come with the library.

    Some licences end with advice on how to apply them, which many copies leave out; they are known in both forms.
    """
    titles: dict[str, list[str]] = {}
    for line in (folder / "titles.tsv").read_text().splitlines():
        name, title = line.split("\t")
        titles.setdefault(name, []).append(title)
    known = []
    for path in sorted(folder.glob("*.txt")):
        known += [{"license": path.stem, "text": form} for form in _forms(path.read_text(), titles.get(path.stem, []))]
    for line in (folder / "notices.tsv").read_text().splitlines():
        name, notice = line.split("\t")
        known.append({"license": name, "text": notice})
    parsed = F.from_json(F.lit(json.dumps(known)), "array<struct<license: string, text: string>>")
    return spark.range(1).select(F.inline(parsed))


def scan_licenses(docs: DataFrame, known: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per key: ``licenses`` (sorted names), and ``entire``, whether the entire text is a licence.

    ``known`` is a list of licences (``license``, ``text``), a few thousand at
    most; its digests are broadcast. Rows that share a key, null included, are
    taken as one document. A null or empty text has no licence.
    """
    known = known.select("license", F.element_at(digests(F.col("text")), 1).alias("digest")).distinct()
    units = docs.select(column(docs, key).alias("key"), F.posexplode_outer(digests(column(docs, text))).alias("unit", "digest"))
    found = units.join(F.broadcast(known), "digest", "left").filter("license IS NOT NULL OR coalesce(unit, 0) = 0")
    return found.groupBy("key").agg(
        F.sort_array(F.collect_set("license")).alias("licenses"),
        F.coalesce(F.bool_or(F.expr("unit = 0 AND license IS NOT NULL")), F.lit(False)).alias("entire"),
    )
