"""Finding personal data in texts, also where it is disguised.

Plain addresses and numbers are found by pattern.  Disguised ones are first
rewritten: look-alike letters and digits, spelled-out digits ("five five five")
and written-out signs ("name [at] host dot org") become the characters they
stand for, and characters without width go.  Every rewrite keeps where it came
from, so what the patterns find in the rewritten text is reported at its place
in the source.
"""

from __future__ import annotations

import bisect
import functools
import hashlib
import re
import unicodedata
from collections.abc import Iterator

from pyspark.sql import DataFrame

from hirelens.llm.texts import per_text

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, place of the kind in KINDS, end

LOCAL = re.compile(r"[A-Za-z0-9._%+-]*")
HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")

#: Letters that look like Latin ones and have no common form with them, in pairs: Cyrillic, Greek, Armenian, Latin.
LOOKALIKES = dict(zip(
    "аеорсухіјѕԁһӏԛԝѵԍґгпАВЕКМНОРСТХУІЈЅԌԚԜ" "αορνικτυγωΑΒΕΖΗΙΚΜΝΟΡΤΥΧϹϳ" "օսհոցզԼՕՍՏ" "ıɑɡɩʟɪƖǀℓ",
    "aeopcyxijsdhlqwvgrrnABEKMHOPCTXYIJSGQW" "aopviktuywABEZHIKMNOPTYXCj" "ouhngqLOUS" "iagililll"))
#: Digits as words in English, German, French and Spanish.
DIGIT_WORDS = {
    "zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7",
    "eight": "8", "nine": "9",
    "null": "0", "eins": "1", "zwei": "2", "drei": "3", "vier": "4", "fünf": "5", "sechs": "6", "sieben": "7",
    "acht": "8", "neun": "9",
    "zéro": "0", "un": "1", "deux": "2", "trois": "3", "quatre": "4", "cinq": "5", "sept": "7", "huit": "8",
    "neuf": "9",
    "cero": "0", "uno": "1", "dos": "2", "tres": "3", "cuatro": "4", "cinco": "5", "seis": "6", "siete": "7",
    "ocho": "8", "nueve": "9",
}
_DIGIT = r"\b(?:" + "|".join(DIGIT_WORDS) + r")\b"
SPELLED_PART = re.compile(r"[^\W\d_]+")
_AT, _DOT = r"(?:at|arroba|arobase|ät)", r"(?:dot|punkt|point|punto)"
_OPEN, _CLOSE = r"\s?[\[({<]\s?", r"\s?[\])}>]\s?"
_WRITTEN_DOT = rf"(?:{_OPEN}(?:{_DOT}|\.){_CLOSE}|\s{_DOT}\s)"
_NUMBER = rf"(?:[0-9]++|{_DIGIT})"
#: Numbers and digit words side by side, also with written-out dots between them, with "plus" if it is before them.
NUMBERS = re.compile(rf"(?:\bplus[ -]+)?{_NUMBER}(?:(?:{_WRITTEN_DOT}|[ ,.()-]{{1,3}}){_NUMBER})+(?!@)", re.I)
#: What is rewritten in them: digit words in a row, and dots.
NUMBER_PARTS = re.compile(
    rf"(?P<plus>\bplus[ -]+)|(?P<dot>{_WRITTEN_DOT})|{_DIGIT}(?:[ ,.-]{{1,2}}{_DIGIT})*", re.I)
DOTTED = re.compile(rf"[0-9]{_WRITTEN_DOT}[0-9]", re.I)
#: Digits by which a number has to be longer than a plain one within it: a word like "one" may just follow it.
LONGER = 4
#: Signs of an address; all but a plain @ are written out.
SIGN = re.compile(rf"(?P<at>@|{_OPEN}(?:{_AT}|@){_CLOSE}|\s{_AT}\s|\s@\s)"
                  rf"|(?P<dot>{_OPEN}(?:{_DOT}|\.){_CLOSE}|\s{_DOT}\s)", re.I)
WRITTEN_SIGN = re.compile(rf"[\[({{<]|\s(?:@|{_AT}|{_DOT})\s")
#: What stands between the signs of one address.
NAMES = re.compile(r"[A-Za-z0-9_%+-]++(?:\.[A-Za-z0-9_%+-]++)*+")
#: Characters without width, as they break up identifiers unseen.
UNSEEN = re.compile("[\u00ad\u200b-\u200d\u2060\ufeff]+")
#: An @ written as a bare word, as it also stands in sentences.
BARE_AT = re.compile(rf"\s{_AT}\s", re.I)
#: Endings that a host must have after a bare "at": other words rarely stand there by chance.
HOST_ENDINGS = frozenset(
    "com org net edu gov mil int info biz name pro xyz online site shop tech cloud io co ai app dev test example "
    "eu uk us ca au de fr es it nl ch at be pl se no dk fi pt ie br mx ar jp cn in ru cz sk hu ro bg gr tr ua by lt lv ee hr si rs "
    "lu li mt cy nz kr tw hk sg th vn ph id pk bd lk za ng ke eg ma tn il ae sa ir cl pe uy ve ec kz ge".split())
#: Words before "at" that tell of a place, not of a mailbox.
NO_MAILBOX = frozenset("us me him her them it out up here look looking visit online available found website site page "
                       "more and or is are was were be hosted".split())


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Local part, @ and a host with a dot, leftmost first.

    Found from each @ outwards, so that long runs of letters without one cost nothing.
    """
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and LOCAL.fullmatch(text, start - 1, start):
            start -= 1
        found = HOST.match(text, at) if start < at else None
        if found:
            yield start, found.end()
        done = found.end() if found else at + 1
        at = text.find("@", done)


def plain(text: str) -> list[Span]:
    """Spans of undisguised personal data, ordered by start and kind."""
    spans = [(start, 0, end) for start, end in emails(text)]
    for m in ADDRESS.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            spans.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := NOT_DIGIT.sub("", m[0])) <= 19 and luhn(digits):
            spans.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 10 <= len(NOT_DIGIT.sub("", m[0])) <= 15:
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


class Rewritten:
    """A text and, for each replaced piece, where it stood in the source.

    Only replacements are kept: between them, positions differ by a constant.
    """

    def __init__(self, text: str, edits: list[tuple[int, int, str]]):
        parts, self.starts, self.edits, done, size = [], [], edits, 0, 0
        for start, end, new in edits:
            parts += text[done:start], new
            size += start - done
            self.starts.append(size)
            size, done = size + len(new), end
        self.text = "".join([*parts, text[done:]])

    def source(self, position: int, end: bool) -> int:
        """The place in the source of a span's start or end."""
        i = bisect.bisect_left(self.starts, position) - 1 if end else bisect.bisect_right(self.starts, position) - 1
        if i < 0:
            return position
        old_start, old_end, new = self.edits[i]
        within = position - self.starts[i]
        if within >= len(new) and (within > len(new) or end or new != ""):
            return old_end + within - len(new)
        return old_end if end else old_start

    def touched(self, start: int, end: int) -> bool:
        """Whether a span of the rewritten text holds part of a replacement."""
        i = bisect.bisect_left(self.starts, end) - 1
        return i >= 0 and self.starts[i] + len(self.edits[i][2]) > start


@functools.lru_cache(maxsize=None)
def plain_character(c: str) -> str:
    """The ASCII character that another one stands for, or itself: styled, wide and circled forms, other digits."""
    form = LOOKALIKES.get(c) or (str(unicodedata.decimal(c)) if c.isdecimal() else unicodedata.normalize("NFKC", c))
    return form if len(form) == 1 and form.isascii() and form.isprintable() and not form.isspace() else c


def lookalikes(text: str) -> str:
    """The text with look-alike characters replaced one for one."""
    if text.isascii():
        return text
    table = {ord(c): new for c in set(text) if c > "\x7f" and (new := plain_character(c)) != c}
    return text.translate(table) if table else text


def written_addresses(text: str) -> Iterator[tuple[int, int, str]]:
    """Replacements for the written-out signs of addresses.

    A transducer: it reads the signs in order and holds those that only names
    part.  Where something else comes between, it writes the held ones as @ and
    dots if an @ is among them, and starts anew.  Addresses may have any length.
    """
    def written(signs: list[re.Match]) -> Iterator[tuple[int, int, str]]:
        if signs and not NAMES.match(text, signs[-1].end()):
            signs.pop()
        if any(sign["at"] for sign in signs):
            for sign in signs:
                if sign[0] != "@":
                    yield sign.start(), sign.end(), "@" if sign["at"] else "."

    held: list[re.Match] = []
    for sign in SIGN.finditer(text):
        if not held or not NAMES.fullmatch(text, held[-1].end(), sign.start()):
            yield from written(held)
            held = []
            if not NAMES.match(text, max(sign.start() - 1, 0), sign.start()):
                continue
        held.append(sign)
    yield from written(held)


def written_out(text: str) -> list[tuple[int, int, str]]:
    """Replacements for spelled digits, written-out signs and unseen characters, by position."""
    edits, lower = [], text.lower()
    words = set(lower.replace(",", " ").replace(".", " ").replace("-", " ").split())
    for m in () if words.isdisjoint(DIGIT_WORDS) and not DOTTED.search(text) else NUMBERS.finditer(text):
        for part in NUMBER_PARTS.finditer(text, m.start(), m.end()):
            new = "+" if part["plus"] else "." if part["dot"] else "".join(
                DIGIT_WORDS[w.lower()] for w in SPELLED_PART.findall(part[0]))
            edits.append((part.start(), part.end(), new))
    if WRITTEN_SIGN.search(lower):
        edits += written_addresses(text)
    if not text.isascii():
        edits += [(m.start(), m.end(), "") for m in UNSEEN.finditer(text)]
    kept, done = [], 0
    for edit in sorted(edits):
        if edit[0] >= done:
            kept.append(edit)
            done = edit[1]
    return kept


def likely_email(address: str, source: str) -> bool:
    """Whether an address that was brought out by rewriting ``source`` is one, judged by itself."""
    ending = address.rpartition(".")[2].lower()
    if BARE_AT.search(source):
        return ending in HOST_ENDINGS and address.partition("@")[0].lower() not in NO_MAILBOX
    return not ending.isdigit() or not WRITTEN_SIGN.search(source.lower())


def _told_apart(new: str, text: str, a: int, kind: int, b: int, known: list[Span]) -> bool:
    """Whether a span is more than a known one of its kind with a few words beside it."""
    n_digits = lambda s: len(NOT_DIGIT.sub("", s))
    return not any(k == kind and (s <= a and b <= e or kind and a <= s and e <= b and
                                  n_digits(new) < n_digits(text[s:e]) + LONGER) for s, k, e in known)


def disguised(text: str, known: list[Span]) -> list[Span]:
    """Spans that only rewriting brings out, apart from those within a known span of their kind."""
    same_length = lookalikes(text)
    edits = written_out(same_length)
    if same_length is text and not edits:
        return []
    new, found = Rewritten(same_length, edits), []
    for start, kind, end in plain(new.text):
        a, b = new.source(start, False), new.source(end, True)
        if new.touched(start, end) or text[a:b] != same_length[a:b]:
            if _told_apart(new.text[start:end], text, a, kind, b, known) and (
                    kind or likely_email(new.text[start:end], same_length[a:b])):
                found.append((a, kind, b))
    return found


def listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Email and IP addresses, card and phone numbers in every text.

    Returns doc_id; n_email, n_ip, n_card and n_phone, the numbers of plain
    spans; base_sha256, the digest of the list of plain spans; spans, the list
    of all spans, disguised ones included; and n_disguised.  A span reads
    ``kind:start:end`` in code points, end exclusive; lists are ordered by
    start, then kind.  A NULL or empty text has no spans.
    """
    def digest(texts):
        rows = []
        for text in texts:
            base = plain(text)
            more = disguised(text, base)
            counts = [sum(kind == k for _, kind, _ in base) for k in range(len(KINDS))]
            rows.append((*counts, hashlib.sha256(listed(base).encode()).hexdigest(),
                         listed(sorted(base + more)), len(more)))
        return rows

    return per_text(docs, digest, "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, "
                                  "spans string, n_disguised long")
