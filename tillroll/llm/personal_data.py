"""Find e-mail addresses, IP addresses, payment cards and phone numbers, also disguised ones.

Each text is searched as it is. If it holds look-alike letters, spelled digits or disguises such as "(at)" and
"[dot]", it is also rewritten to plain characters and searched again. The rewriting keeps where every piece
came from, so new finds are reported at their place in the source text. Finds in the source always stay; new
ones that overlap a find of the same kind are left out.

Positions count code points from 0; ends are exclusive. Null texts count as empty.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

#: In the order in which finds with the same start are listed.
KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: The look-behind and the possessive repeats keep the search linear in long runs of digits.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")

#: Letters of other scripts that look like Latin ones.
LOOK_ALIKES = dict(zip("АВЕКМНОРСТХавеокмнорстухіјѕһԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧονα", "ABEKMHOPCTXaBeokMHopcTyxijshdqwABEZHIKMNOPTYXova"))
#: Full-width forms lie at a fixed distance from their ASCII characters.
PLAIN = {ord(a): b for a, b in LOOK_ALIKES.items()} | {0xFF00 + i: chr(0x20 + i) for i in range(1, 95)}
UNUSUAL = re.compile(f"[{''.join(map(chr, PLAIN))}]")
NUMBERS = ("zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine")
_NUMBER = f"(?:{'|'.join(NUMBERS)})"
_DOT = r"(?: ?[\[({<] ?dot ?[\])}>] ?| dot )"
DISGUISE = re.compile(
    rf"(?P<at> ?[\[({{<] ?at ?[\])}}>] ?| at (?=[a-z0-9-]+{_DOT}[a-z0-9]))|(?P<dot>{_DOT})"
    rf"|(?P<plus>\bplus (?=[0-9]|{_NUMBER}\b))|(?P<digits>\b{_NUMBER}(?:[ -]{_NUMBER}){{2,}}\b)",
    re.IGNORECASE,
)


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        total += int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10))
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Searches around each @, as a pattern that starts with the name takes too long in long words."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            done = found.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def find_plain(text: str) -> list[tuple[int, int, int]]:
    """(start, place of the kind in KINDS, end) of everything that is written plainly, in order."""
    found = [(a, 0, b) for a, b in _emails(text)] if "@" in text else []
    if not DIGIT.search(text):
        return found
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(DIGIT.findall(m[0])) <= 15]
    return sorted(found)


def _written_plainly(found: re.Match[str]) -> str:
    if found.lastgroup == "digits":
        return "".join(str(NUMBERS.index(word.lower())) for word in re.split("[ -]", found[0]))
    return {"at": "@", "dot": ".", "plus": "+"}[found.lastgroup or ""]


def find_disguised(text: str) -> list[tuple[int, int, int]]:
    """Finds of the rewritten text, at their places in the source text."""
    plain = text.translate(PLAIN) if UNUSUAL.search(text) else text  # one character for each
    parts: list[str] = []
    starts, sources, copied = [0], [0], [True]  # of each part: in the rewritten text, in the source, and if it is a copy
    done = length = 0
    for found in DISGUISE.finditer(plain):
        for part, source, copy in ((plain[done : found.start()], done, True), (_written_plainly(found), found.start(), False)):
            parts.append(part)
            starts.append(length)
            sources.append(source)
            copied.append(copy)
            length += len(part)
        done = found.end()
        starts.append(length)
        sources.append(done)
        copied.append(True)
    if not parts and plain is text:
        return []

    def start_of(place: int) -> int:
        k = bisect_right(starts, place) - 1
        return sources[k] + (place - starts[k]) * copied[k]

    def end_of(place: int) -> int:
        k = bisect_right(starts, place - 1) - 1
        return sources[k] + place - starts[k] if copied[k] else sources[k + 1]

    return [(start_of(a), kind, end_of(b)) for a, kind, b in find_plain("".join([*parts, plain[done:]]))]


def _apart(more: list[tuple[int, int, int]], base: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Those of more that overlap nothing of the same kind in base, whose finds of one kind are in order and apart."""
    out = []
    for kind in range(len(KINDS)) if more else ():
        own = [(a, b) for a, k, b in base if k == kind]
        for a, k, b in more:
            if k == kind:
                before = bisect_right(own, (b - 1, b)) - 1  # the last one that starts before b
                if before < 0 or own[before][1] <= a:
                    out.append((a, k, b))
    return out


def _listed(found: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{a}:{b}" for a, kind, b in found)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """(doc_id, n_email, n_ip, n_card, n_phone, base, spans) for every row.

    The counts and base are of what is written plainly; spans adds what was disguised. Both list
    kind:start:end.
    """

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text in frame["text"]:
                text = text or ""
                base = find_plain(text)
                more = _apart(find_disguised(text), base)
                counts = [sum(kind == k for _, kind, _ in base) for k in range(len(KINDS))]
                rows.append((*counts, _listed(base), _listed(sorted(base + more))))
            out = pd.DataFrame(rows, columns=[*(f"n_{k}" for k in KINDS), "base", "spans"])
            out.insert(0, "doc_id", frame["doc_id"].to_numpy())
            yield out

    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return documents.selectExpr("CAST(doc_id AS string) AS doc_id", "CAST(text AS string) AS text").mapInPandas(search, f"doc_id string, {counts}, base string, spans string").selectExpr("CAST(doc_id AS long) AS doc_id", "* EXCEPT (doc_id)")
