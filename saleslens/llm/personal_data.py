"""Finding e-mail addresses, IP addresses, payment cards and phone numbers, disguised ones too.

Text is searched as it is and once more after *deobfuscation*: look-alike letters and digits
become plain ones, spelled digits become digits, and written-out "at" and "dot" become signs. Each
step keeps a map from its output back to the source, so a match in the plain text is reported
where it stands in the original.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslens.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int]

EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
# A run of digits that fails from its first digit fails from every later one, so only its start
# is tried.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Letters and digits of other scripts that look like Latin ones, and their plain forms.
LOOKALIKES = str.maketrans(
    "аеіјорсухѕԁһӏАВЕІЈКМНОРСТУХЅαορνΑΒΕΖΗΙΚΜΝΟΡΤΥΧ＠．﹫․。",
    "aeijopcyxsdhlABEIJKMHOPCTYXSaopvABEZHIKMNOPTYX@.@..",
) | {full: full - 0xFEE0 for full in range(0xFF01, 0xFF5F)}
STRANGE = re.compile("[" + re.escape("".join(map(chr, LOOKALIKES))) + "]")

DIGITS = {w: str(d) for d, w in enumerate("zero one two three four five six seven eight nine".split())} | {"oh": "0"}
# Upper case of ASCII only: the "ı" of another language is no "i" here.
SPELLED = "(?ai:" + "|".join(DIGITS) + ")"
# Every spelled digit becomes a figure, and those in a row become one number. Whether it belongs to
# an identifier is for the checks of the plain text to say, so figures and words may mix.
NUMBER = re.compile(
    rf"\b(?:plus[ -]++(?=[0-9]|{SPELLED}\b)|(?P<digit>{SPELLED})\b(?:[ -]++(?={SPELLED}\b))?+)", re.IGNORECASE
)
# "name [at] host [dot] org", "name(at)host.org", "name at host dot org": the part after the name.
# A bare "at" counts only with a written-out dot after it. White space runs are entered at their
# start only, and nothing is tried twice, so long runs cost linear time.
LABEL = r"[A-Za-z0-9-]++"
BRACKETED_AT, BRACKETED_DOT = (rf"(?<!\s)\s*+[\[({{<]\s*+(?:{word})\s*+[\])}}>]\s*+" for word in ("at|@", r"dot|\."))
BARE_AT, BARE_DOT = (rf"(?<!\s)\s++{word}\s++" for word in ("at", "dot"))
WRITTEN_DOT = rf"(?:{BRACKETED_DOT}|{BARE_DOT})"
HOST = re.compile(
    rf"(?P<at>{BRACKETED_AT})(?P<host>{LABEL}(?:(?:{WRITTEN_DOT}|\.){LABEL})++)"
    rf"|(?P<bare_at>{BARE_AT}|@)(?P<bare_host>{LABEL}(?:{WRITTEN_DOT}{LABEL})++)",
    re.IGNORECASE,
)
DOT = re.compile(WRITTEN_DOT, re.IGNORECASE)
# Between figures any written-out dot is undone; whether they make an IP address is checked later.
FIGURE_DOT = re.compile(rf"(?<=[0-9]){WRITTEN_DOT}(?=[0-9])", re.IGNORECASE)
DISGUISE = re.compile(r"\bdot\b|[\[({<]\s*+(?:at|@|\.)\s*+[\])}>]", re.IGNORECASE)


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def small(part: str) -> bool:
    """Whether a part of an IP address is at most 255."""
    digits = part.lstrip("0")
    return len(digits) < 4 and int(digits or 0) < 256


def find_emails(text: str) -> list[Span]:
    """E-mail spans, found from each @ backwards, so text without one costs a single search."""
    spans, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and LOCAL.match(text, start - 1):
            start -= 1
        if match := EMAIL.match(text, start):
            spans.append(match.span())
            end = match.end()
        at = text.find("@", max(at + 1, end))
    return spans


def find_identifiers(text: str) -> dict[str, list[Span]]:
    """The spans of every kind of identifier in plain text, leftmost first, without overlap."""

    def digits(match: re.Match) -> str:
        return "".join(c for c in match[0] if "0" <= c <= "9")

    return {
        "email": find_emails(text),
        "ip": [m.span() for m in IP.finditer(text) if all(small(part) for part in m[0].split("."))],
        "card": [m.span() for m in CARD.finditer(text) if 13 <= len(d := digits(m)) <= 19 and luhn(d)],
        "phone": [m.span() for m in PHONE.finditer(text) if 9 <= len(digits(m)) <= 15],
    }


class Transduced:
    """A text under rewriting that knows where each piece came from in the source."""

    def __init__(self, text: str, before: Transduced | None = None):
        self.text, self.before, self.starts, self.sources = text, before, [0], [(0, len(text), True)]

    def rewrite(self, edits: list[tuple[int, int, str]]) -> Transduced:
        """Replace spans of the text. Kept stretches map one to one, new ones as a whole.

        Of edits that overlap, the first one counts.
        """
        source, pieces, at = self.text, [], 0
        for start, end, new in [*sorted(edits), (len(source), len(source), "")]:
            if start < at:
                continue
            pieces += [(source[at:start], at, start, True), (new, start, end, False)]
            at = end
        out = Transduced("".join(piece[0] for piece in pieces), self)
        out.starts, out.sources, position = [], [], 0
        for piece, start, end, same in pieces:
            if piece:
                out.starts.append(position)
                out.sources.append((start, end, same))
                position += len(piece)
        return out

    def source_span(self, start: int, end: int) -> Span:
        """Where a span of the rewritten text stands in the source."""
        first, last = bisect_right(self.starts, start) - 1, bisect_right(self.starts, end - 1) - 1
        a, b = self.sources[first], self.sources[last]
        span = (
            a[0] + start - self.starts[first] if a[2] else a[0],
            b[0] + end - self.starts[last] if b[2] else b[1],
        )
        return self.before.source_span(*span) if self.before else span


def written_signs(text: str) -> list[tuple[int, int, str]]:
    """Edits that turn written-out "at" and "dot" of e-mail and IP addresses into signs."""
    if not DISGUISE.search(text):
        return []
    edits = [(*dot.span(), ".") for dot in FIGURE_DOT.finditer(text)]
    dots, over = None, 0
    for match in HOST.finditer(text):
        sign, host = ("at", "host") if match["at"] else ("bare_at", "bare_host")
        edits.append((*match.span(sign), "@"))
        edits += [(*dot.span(), ".") for dot in DOT.finditer(text, *match.span(host))]
        # Dots in the name are found backwards from the "at", no further than the last address.
        if dots is None:
            dots = {dot.end(): dot.start() for dot in DOT.finditer(text)}
        start = match.start()
        while start > over:
            if LOCAL.match(text, start - 1):
                start -= 1
            elif (before := dots.get(start, 0)) > over and LOCAL.match(text, before - 1):
                edits.append((before, start, "."))
                start = before
            else:
                break
        over = match.end()
    return edits


def deobfuscate(text: str) -> Transduced | None:
    """The text without disguises, or None if it has none."""
    plain = text.translate(LOOKALIKES) if not text.isascii() and STRANGE.search(text) else text
    clear = Transduced(plain)
    if numbers := [(*m.span(), DIGITS[m["digit"].lower()] if m["digit"] else "+") for m in NUMBER.finditer(plain)]:
        clear = clear.rewrite(numbers)
    if signs := written_signs(clear.text):
        clear = clear.rewrite(signs)
    return None if clear.text == text else clear


def find_personal_data(text: str | None) -> tuple[dict[str, list[Span]], dict[str, list[Span]]]:
    """Spans by kind in code points, end exclusive: those in plain sight, and the disguised ones.

    A disguised span never overlaps a plain one of its kind.
    """
    text = text or ""
    base = find_identifiers(text)
    if (clear := deobfuscate(text)) is None:
        return base, {kind: [] for kind in KINDS}
    hidden = {}
    for kind, spans in find_identifiers(clear.text).items():
        plain = base[kind]
        starts, ends = [start for start, _ in plain], [end for _, end in plain]
        mapped = (clear.source_span(*span) for span in spans)
        # Plain spans are in order: none is in the way if all that start before the end are over.
        hidden[kind] = [s for s in mapped if bisect_left(starts, s[1]) == bisect_right(ends, s[0])]
    return base, hidden


def listed(spans: dict[str, list[Span]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind in KINDS for start, end in sorted(spans[kind]))


def _find(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in texts:
        rows = []
        for text in batch:
            base, hidden = find_personal_data(text)
            both = {kind: base[kind] + hidden[kind] for kind in KINDS}
            rows.append((*(len(base[kind]) for kind in KINDS), listed(base), listed(both)))
        yield pd.DataFrame(rows, columns=[*KINDS, "plain", "spans"])


def mark_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``personal_data`` to rows with a ``text``.

    It holds the number of plain identifiers of each kind (email, ip, card, phone), their spans
    (``plain``) and all spans with the disguised ones (``spans``), as text kind:start:end. A null
    text is empty and has none. All rows and other columns are kept.
    """
    find = F.pandas_udf(_find, "email long, ip long, card long, phone long, plain string, spans string")
    return docs.withColumn("personal_data", find("text"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: identifiers in plain sight by kind, the digest of their spans, and all spans."""
    found = mark_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id",
        *[F.col("personal_data")[kind].alias(f"n_{kind}") for kind in KINDS],
        F.sha2("personal_data.plain", 256).alias("base_sha256"),
        "personal_data.spans",
    )
