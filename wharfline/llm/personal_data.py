"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Patterns find what is written in the usual way.  A character tagger adds other
notations, such as ``name [at] mail.example`` or a phone number without its
country code.  It reads overlapping windows around digits and at signs, which
every such value holds.  A span that the tagger proposes counts if most of the
windows that hold it whole agree, if it is a valid value once its notation is
undone, and if it touches no pattern's span.

The tagger learns from labelled spans: made-up values in many notations, and
harmless numbers, codes and dates, put into pieces of the corpus itself.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharfline.llm.batches import slices
from wharfline.llm.char_tagger import Tagger, train

KINDS = ("email", "ip", "card", "phone")
#: Characters of a window and from one window's start to the next; spans up to the difference lie whole in some window.
WINDOW, STEP = 64, 24
#: Pieces of the corpus that are read to fit the tagger, at most, and labelled windows made from them.
FIT_PIECES, FIT_WINDOWS = 600, 1800
#: Windows that are decoded at once.
DECODED = 1024

Span = tuple[str, int, int]

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Starting at the first digit of a number and never giving digits back changes no match, and keeps long numbers linear.
_NUMBERS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_SIGNAL = re.compile(r"[0-9@]|[(\[{] ?at ?[)\]}]", re.IGNORECASE)
_AT = re.compile(r"\s*(?:@|[(\[{]\s*(?:@|at)\s*[)\]}])\s*", re.IGNORECASE)
_DOT = re.compile(r"\s*[(\[{]\s*(?:\.|dot)\s*[)\]}]\s*|\s+(?:\.|dot)\s+", re.IGNORECASE)
_LOOSE_PHONE = re.compile(r"[+(]?[0-9]+(?:[ ()./-]{1,3}[0-9]+){2,}")


def passes_luhn(digits: str) -> bool:
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def is_valid(kind: str, text: str) -> bool:
    """Whether a pattern's match is a value of its kind."""
    digits = re.sub(r"[^0-9]", "", text)
    if kind == "ip":
        return all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in text.split(".")))
    if kind == "card":
        return 13 <= len(digits) <= 19 and passes_luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right: what may stand before each at sign, and a domain of two parts or more after it."""
    free = 0
    at = text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def pattern_spans(text: str) -> list[Span]:
    """(kind, start, end) of all values in their usual notation, by kind, then start."""
    found = [("email", *span) for span in emails(text)]
    for kind, pattern in _NUMBERS.items():
        found += [(kind, *m.span()) for m in pattern.finditer(text) if is_valid(kind, m.group())]
    return found


def is_disguised(kind: str, text: str) -> bool:
    """Whether a text in any notation stands for a value of its kind."""
    if kind == "card":
        text = re.sub(r"[\s./_-]+", "", text)
        return re.fullmatch("[0-9]+", text) is not None and is_valid(kind, text)
    if kind == "phone":
        return _LOOSE_PHONE.fullmatch(text) is not None and is_valid(kind, text)
    text = _DOT.sub(".", _AT.sub("@", text))
    return pattern_spans(text)[:1] == [(kind, 0, len(text))]


_BEGIN = re.compile(r"(?<![A-Za-z0-9._%+(-])[+(]?[A-Za-z0-9]")
_END = re.compile(r"[A-Za-z0-9](?![A-Za-z0-9])")


def whole_words(text: str, start: int, end: int, most: int = 6) -> tuple[int, int]:
    """The span with each edge moved to the nearest edge of a word, if one is near: the tagger may miss it by a few characters."""
    begins = [m.start() for m in _BEGIN.finditer(text, max(0, start - most), start + most)]
    ends = [m.end() for m in _END.finditer(text, max(0, end - most), end + most)]
    start, end = min(begins, key=lambda at: abs(at - start), default=start), min(ends, key=lambda at: abs(at - end), default=end)
    return start + (text[start : start + 1] == "(" and ")" not in text[start:end]), end


# Characters as the tagger sees them: any letter case, any digit, any blank, and all beyond ASCII alike.
_CODES = np.array([48 if chr(c).isdigit() else 32 if chr(c).isspace() else ord(chr(c).lower()) for c in range(127)] + [127], np.uint8)


def codes(text: str) -> np.ndarray:
    return _CODES[np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), 127)]


def window_of(text: np.ndarray, start: int) -> np.ndarray:
    out = np.zeros(WINDOW, np.uint8)
    part = text[start : start + WINDOW]
    out[: len(part)] = part
    return out


def tagged_spans(tags: np.ndarray) -> Iterator[Span]:
    """Spans of a window's tags: 0 is outside, 2k + 1 begins the kind k and 2k + 2 goes on with it."""
    start = 0
    for at in range(1, len(tags) + 1):
        goes_on = at < len(tags) and (tags[at] == tags[start] == 0 or tags[start] and tags[at] == (tags[start] + 1) // 2 * 2)
        if not goes_on:
            if tags[start]:
                yield KINDS[(tags[start] - 1) // 2], start, at
            start = at


def holding(start: int, end: int, length: int) -> int:
    """How many windows hold a span whole, with a character to spare where the text goes on."""
    windows = range(max(0, (end - WINDOW) // STEP), start // STEP + 1)
    return sum((k == 0 or k * STEP < start) and (end < k * STEP + WINDOW or end == length) for k in windows)


def tagger_spans(tagger: Tagger, texts: list[str], known: list[list[Span]]) -> list[list[Span]]:
    """Further spans of each text that touch none of its ``known`` ones."""
    windows = []
    for row, text in enumerate(texts):
        signals = {m.start() for m in _SIGNAL.finditer(text)}
        starts = {k for at in signals for k in range(max(0, (at - WINDOW) // STEP + 1), at // STEP + 1)}
        windows += [(row, k * STEP) for k in sorted(starts)]
    votes: list[Counter[Span]] = [Counter() for _ in texts]
    coded: tuple[int, np.ndarray] = (-1, np.zeros(0, np.uint8))
    for at in range(0, len(windows), DECODED):
        block = []
        for row, start in windows[at : at + DECODED]:
            if coded[0] != row:
                coded = (row, codes(texts[row]))
            block.append(window_of(coded[1], start))
        for (row, start), tags in zip(windows[at : at + DECODED], tagger.decode(np.stack(block)), strict=True):
            if tags.any():
                votes[row].update({(kind, *whole_words(texts[row], start + a, start + b)) for kind, a, b in tagged_spans(tags) if start == 0 or a})
    out = []
    for text, found, taken in zip(texts, votes, known, strict=True):
        agreed = [s for s, n in found.items() if 2 * n > holding(s[1], s[2], len(text)) > 0 and is_disguised(s[0], text[s[1] : s[2]])]
        # Longer spans first; every one kept bars those that overlap it.
        free = sorted(taken, key=lambda s: s[1]), []
        for span in sorted(agreed, key=lambda s: (s[1] - s[2], s[1], s[0])):
            if all(span[2] <= a or b <= span[1] for spans in free for _, a, b in spans):
                free[1].append(span)
        out.append(free[1])
    return out


def made_value(random: Random) -> tuple[str | None, str]:
    """A made-up value with its kind, or something harmless that looks like one, with None."""

    def digits(*lengths: int) -> list[str]:
        return ["".join(random.choice("0123456789") for _ in range(n)) for n in lengths]

    def word(least: int = 3) -> str:
        return "".join(random.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(random.randint(least, 8)))

    kind = random.choice((*KINDS, None, None))
    if kind == "email":
        at = random.choice(("@", "@", " @ ", "(at)", " [at] ", "[@]", " (at) "))
        dot = random.choice((".", ".", "[.]", " dot ", " [dot] ")) if at == "@" else "."
        name = word() + random.choice(("", "." + word(), "." + digits(2)[0], "_" + digits(3)[0]))
        return kind, name + at + dot.join([word() + random.choice(("", digits(1)[0])), *random.choice(([], [word()])), random.choice(("com", "org", "net", "de"))])
    if kind == "ip":
        return kind, random.choice((".", "[.]", " . ", "(.)")).join(str(random.randint(0, 255)) for _ in range(4))
    if kind == "card":
        number = digits(15)[0]
        number += next(d for d in "0123456789" if passes_luhn(number + d))
        return kind, random.choice(("", " ", "-", ".", "/", "_")).join(number[i : i + 4] for i in range(0, 16, 4))
    if kind == "phone":
        form = random.choice(("+{3} ({0}) {1}-{2}", "({0}) {1}-{2}", "{0}-{1}-{2}", "{0}.{1}.{2}", "+{3}{3} {0} {1}{2}", "00{3}{3} {0} {1} {2}", "0{0}/{1} {2}"))
        return kind, form.format(*digits(3, 3, 4, 1))
    a, b, c, d = digits(2, 2, 4, 6)
    form = random.choice((
        "{2}-{0}-{1}", "{0}/{1}/{2}", "{0}:{1}:{0}", "{2}-{0}-{1} {0}:{1}", "{0}.{1}.{2}", "{0},{3}.{1}", "v{0}.{1}", "978-3-{0}-{3}-1", "{3}", "{3}{2}", "{3}{3}{3}{3}", "{0}-{1}",
        "{0} {3}", "token={w}{3}{v}{2}", "@{w}", "{w}-{2}-{0}", "https://{w}.com/{2}/{0}/{v}", "{w}{0}", "{2} {v} {0}", "{0}%", "@{w}: {v}", "{w} @ {v}",
    ))
    return None, form.format(a, b, c, d, w=word(), v=word())


def labelled_texts(pieces: list[str], count: int, seed: int = 11) -> Iterator[tuple[str, list[Span]]]:
    """Texts with their spans: pieces of the corpus around made-up values."""
    random = Random(seed)
    for _ in range(count):
        left, right = random.choice(pieces)[: random.randint(0, WINDOW)], random.choice(pieces)
        text = left + (random.choice((" ", " ", " ", ": ", "\n", " (", "=")) if left else "")
        spans = [s for s in pattern_spans(left) if s[2] < len(left)]
        for _ in range(random.choice((1, 1, 2))):
            kind, value = made_value(random)
            spans += [(kind, len(text), len(text) + len(value))] if kind else []
            text += value + random.choice((" ", " ", " ", ". ", ", ", "\n", ") "))
        yield text + right, spans + [(kind, len(text) + a, len(text) + b) for kind, a, b in pattern_spans(right)]


def fit_tagger(labelled: Iterable[tuple[str, list[Span]]], seed: int = 11) -> Tagger:
    """A tagger learnt from texts with their (kind, start, end) spans, one window of each."""
    random, windows, tags = Random(seed), [], []
    for text, spans in labelled:
        tagged = np.zeros(len(text) + WINDOW, np.int64)
        for kind, start, end in spans:
            tagged[start:end] = 2 * KINDS.index(kind) + 2
            tagged[start] -= 1
        at = random.randint(0, max(0, len(text) - WINDOW))
        windows.append(window_of(codes(text), at))
        tags.append(tagged[at : at + WINDOW])
    return train(np.stack(windows), np.stack(tags), 128, 2 * len(KINDS) + 1)


def corpus_tagger(docs: DataFrame, text_column: str = "text") -> Tagger:
    """A tagger for the corpus, fitted on made-up values in pieces of at most about FIT_PIECES of its texts."""
    text = F.col(text_column).cast("string")
    draw = F.pmod(F.xxhash64(text, F.lit("piece")), F.lit(1_000_000))
    share = min(1.0, FIT_PIECES / max(1, docs.count()))
    start = F.pmod(F.xxhash64(text), F.greatest(F.length(text) - WINDOW, F.lit(1))).cast("int") + 1
    drawn = docs.where(text.isNotNull() & (draw < share * 1_000_000)).select(F.substring(text, start, F.lit(WINDOW)).alias("piece")).distinct()
    pieces = sorted(row.piece for row in drawn.limit(2 * FIT_PIECES).collect())
    return fit_tagger(labelled_texts(pieces or [""], FIT_WINDOWS))


def all_spans(tagger: Tagger, texts: list[str]) -> list[list[tuple[str, int, int, bool]]]:
    """(kind, start, end, whether a pattern found it) in each text, by kind in the order of KINDS, then start."""
    usual = [pattern_spans(text) for text in texts]
    added = tagger_spans(tagger, texts, usual)
    return [
        sorted([(*s, True) for s in known] + [(*s, False) for s in more], key=lambda s: (KINDS.index(s[0]), *s[1:]))
        for known, more in zip(usual, added, strict=True)
    ]


def personal_data(docs: DataFrame, tagger: Tagger, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id_column, spans) of every document.

    ``spans`` lists kind, start and end in characters, and whether it has the
    ``usual`` notation that patterns find, by kind in the order of KINDS, then
    start.  A null text counts as empty and has no spans.  Every row is looked
    at by itself, so ids may be null or repeat; other columns are not read.
    """
    fields = [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("usual", pa.bool_())]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = all_spans(tagger, [text or "" for text in part.column("text").to_pylist()])
            named = [[dict(zip(("kind", "start", "end", "usual"), span, strict=True)) for span in spans] for spans in found]
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(named, pa.list_(pa.struct(fields)))], ["id", "spans"])

    kind = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    found = texts.mapInArrow(task, f"id {kind}, spans array<struct<kind: string, start: long, end: long, usual: boolean>>")
    return found.withColumnRenamed("id", id_column)


def masked_documents(docs: DataFrame, tagger: Tagger, text_column: str = "text") -> DataFrame:
    """``docs`` with every span of its texts replaced by the kind in angle brackets; null texts stay null."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text_column):
            texts = part.column(text_column).to_pylist()
            found = all_spans(tagger, [text or "" for text in texts])
            masked = [text and mask(text, [s[:3] for s in spans]) for text, spans in zip(texts, found, strict=True)]
            at = part.schema.get_field_index(text_column)
            yield part.set_column(at, text_column, pa.array(masked, pa.string()))

    return docs.mapInArrow(task, docs.schema)


def mask(text: str, spans: list[Span]) -> str:
    """The text with its spans replaced; of overlapping ones the first counts."""
    out, free = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= free:
            out += [text[free:start], f"<{kind}>"]
        free = max(free, end)
    return "".join([*out, text[free:]])
