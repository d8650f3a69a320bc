"""Personal data in whole texts, found by expanding anchors.

One pass of an Aho-Corasick automaton finds the few strings that personal data cannot do
without: at-signs, plus signs, digits, schemes such as ``tel:`` and cues such as ``IBAN`` or
``password``.  A small parser for each kind then expands the anchor to its exact boundaries and
checks what it found.  Text without anchors costs nothing more, and no parser reads a stretch of
text more than a few times, so time grows with the text's length whatever it holds.

Kinds with a fixed pattern (``BASE_KINDS``) follow the leftmost, non-overlapping matches of that
pattern; a match that fails its check is dropped and not retried.  The other kinds are found only
through their schemes and cues.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kubecast.llm.texts import documents, keyed_texts

BASE_KINDS = ["email", "ip", "card", "phone"]
KINDS = [*BASE_KINDS, "contact", "account", "secret"]

# Schemes whose target is a person's address, words that announce an account or document number,
# and words that announce a credential.
SCHEMES = ["mailto:", "tel:", "sms:", "sip:", "sips:", "xmpp:", "skype:"]
ACCOUNT_CUES = ["iban", "account", "acct", "passport", "ssn", "social security", "tax id"]
SECRET_CUES = ["password", "passwd", "token", "secret", "api_key", "api-key", "apikey"]

LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
DIGITS = re.compile(r"[0-9]++")
DOTTED = re.compile(r"([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])*+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
CONTACT = re.compile(r"[A-Za-z0-9._%+@()-]++")
ACCOUNT = re.compile(r"(?:[ ]?(?:number|no\.?|nr\.?|#))?[ ]{0,2}[:=#]?[ ]{0,2}([A-Z0-9](?:[ -]?[A-Z0-9]){5,33})(?![A-Za-z0-9])", re.IGNORECASE)
SECRET = re.compile(r"[\"']?[ ]{0,2}[:=][ ]{0,2}[\"']?([A-Za-z0-9_+/.~-]{8,}+=*+)")

SPANS_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def luhn(digits: str) -> bool:
    """Whether a number's last digit is its Luhn check digit."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def iban_valid(code: str) -> bool:
    """Whether an account code has the international form and its two check digits are right."""
    if not re.fullmatch(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}", code):
        return False
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


@lru_cache(maxsize=1)
def anchors():
    """The automaton over all anchors; cues are listed in lower, capitalised and upper case."""
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for char in "@+" + string.digits:
        automaton.add_word(char, ("digit" if char.isdigit() else char, 1))
    for kind, cues in (("contact", SCHEMES), ("account", ACCOUNT_CUES), ("secret", SECRET_CUES)):
        for cue in cues:
            for form in {cue, cue.capitalize(), cue.upper()}:
                automaton.add_word(form, (kind, len(form)))
    automaton.make_automaton()
    return automaton


class TextParsers:
    """The parsers of one text; each remembers where its last match ended."""

    def __init__(self, text: str):
        self.text = text
        self.found: list[tuple[str, int, int]] = []
        self.done = dict.fromkeys(KINDS, 0)
        self.last_at = 0

    def add(self, kind: str, start: int, end: int) -> None:
        self.found.append((kind, start, end))

    def email(self, at: int) -> None:
        floor = max(self.done["email"], self.last_at)
        before = self.text[floor:at]
        start = floor + len(before.rstrip(LOCAL_PART))
        self.last_at = at + 1
        if start < at and (domain := DOMAIN.match(self.text, at + 1)):
            self.add("email", start, domain.end())
            self.done["email"] = domain.end()

    def phone(self, at: int) -> None:
        if match := PHONE.match(self.text, at):
            if 8 <= sum(map(str.isdigit, match[0])) <= 15:
                self.add("phone", at, match.end())

    def number(self, at: int) -> None:
        if at >= self.done["ip"]:
            if match := DOTTED.match(self.text, at):
                # Longer parts are out of range too, unless zeros lead.
                if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match.groups()):
                    self.add("ip", at, match.end())
                self.done["ip"] = match.end()
            else:
                self.done["ip"] = DIGITS.match(self.text, at).end()
        if at >= self.done["card"]:
            match = CARD.match(self.text, at)
            self.done["card"] = match.end()
            if match.end() - at >= 16:
                digits = match[0].replace(" ", "").replace("-", "")
                if 16 <= len(digits) <= 19 and luhn(digits):
                    self.add("card", at, match.end())

    def contact(self, begin: int, end: int) -> None:
        """An address after a scheme: a number of five digits or more, or user and host."""
        if begin and self.text[begin - 1].isalnum():
            return
        if target := CONTACT.match(self.text, end):
            if sum(map(str.isdigit, target[0])) >= 5 or "@" in target[0].strip("@"):
                self.add("contact", begin, target.end())

    def account(self, begin: int, end: int) -> None:
        """A number after a cue: a valid IBAN, or at least six digits in its first word or group."""
        match = ACCOUNT.match(self.text, end)
        if not match or match.start(1) < self.done["account"] or (begin and self.text[begin - 1].isalnum()):
            return
        start, code = match.start(1), re.sub("[ -]", "", match[1]).upper()
        if iban_valid(code):
            stop = match.end(1)
        else:
            first = re.match(r"[A-Za-z]{0,3}[0-9]+(?:[ -]?[0-9]+)*", match[1])
            if not first or sum(map(str.isdigit, first[0])) < 6:
                return
            stop = start + first.end()
        self.add("account", start, stop)
        self.done["account"] = stop

    def secret(self, end: int) -> None:
        """A credential assigned to its cue: eight characters or more, a digit among them."""
        match = SECRET.match(self.text, end)
        if match and match.start(1) >= self.done["secret"] and any(map(str.isdigit, match[1])):
            self.add("secret", match.start(1), match.end(1))
            self.done["secret"] = match.end(1)


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all personal data, by kind as in ``KINDS``, then start; in characters."""
    parsers = TextParsers(text)
    numbers = parsers.done
    for last, (kind, size) in anchors().iter(text):
        if kind == "digit":
            if last >= numbers["ip"] or last >= numbers["card"]:
                parsers.number(last)
        elif kind == "@":
            parsers.email(last)
        elif kind == "+":
            parsers.phone(last)
        elif kind == "contact":
            parsers.contact(last + 1 - size, last + 1)
        elif kind == "account":
            parsers.account(last + 1 - size, last + 1)
        else:
            parsers.secret(last + 1)
    return sorted(parsers.found, key=lambda span: (KINDS.index(span[0]), span[1]))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end in characters, end exclusive) of every document.

    Null and empty texts have no spans.  Repeated rows and null ids are treated like any other
    row, very long texts are searched whole, and other columns are not read.
    """

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [
                [{"kind": kind, "start": start, "end": end} for kind, start, end in find_spans(text.as_py())]
                for text in batch.column("text")
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, SPANS_TYPE)], ["doc_id", "spans"])

    rows = keyed_texts(docs)
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(search, f"doc_id {id_type}, spans array<struct<kind: string, start: long, end: long>>")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind in angle brackets.

    Spans that overlap are masked as one, under the kind that starts first.  Null texts stay null.
    """

    @F.pandas_udf("string")
    def mask(texts):
        return texts.map(lambda text: None if text is None else masked(text))

    return docs.withColumn("text", mask("text"))


def masked(text: str) -> str:
    parts, done = [], 0
    for kind, start, end in sorted(find_spans(text), key=lambda span: (span[1], -span[2])):
        if start >= done:
            parts += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def of_kinds(spans: str, kinds: list[str]) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(kinds))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of each document: counts per fixed-pattern kind, their digest and all spans."""
    found = find_personal_data(documents(spark, tables_dir))
    counts = [F.size(of_kinds("spans", [kind])).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    digest = F.sha2(spans_text(of_kinds("spans", BASE_KINDS)), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), spans_text(F.col("spans")).alias("spans"))
