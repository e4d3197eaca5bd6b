"""Personal data replaced by keyed surrogates of the same kind and form.

Detected e-mail addresses, phone and card numbers, bank accounts, social
security numbers, IP addresses, secrets and titled names are replaced
character by character: digits by digits, vowels by vowels and consonants by
consonants of the same script and case.  How far a character moves within its
class depends on the key and on the characters before it, so the replacement
can be undone with the key only, two different values never get the same
surrogate, and one value gets the same surrogate in every document, however it
is spaced or capitalised.  Each word of a name is replaced by itself, after a
title or a common first name and wherever else the document has it, so a person stays the same person
with or without title or first name.  A common first name becomes another one of the same gender and
script; other words of a name keep their last letter, which often shows the gender.  Card numbers keep a right or wrong check digit; phone numbers keep
their country code.  Surrogate addresses end in the reserved ``.example``.

Within a document it is checked that no surrogate equals a value found there or another
surrogate; such a one is made anew in another way.  Where too few short values are left for
that, surrogates may look like other values of the document, but two values never share one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame

#: Characters that may stand for each other.
CLASSES = ("0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "áéíóúàèùâêîôûäöüëï", "çñßł",
           "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ")
PLACE = {c: (group, i) for group in CLASSES for i, c in enumerate(group)}
HEX_PLACE = {c: (group, i) for group in ("0123456789", "abcdef") for i, c in enumerate(group)}

TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra Don Doña Господин Госпожа".split()
#: Common first names that are hardly ever other words: women's and men's, in Latin and Cyrillic script.
FIRST_NAMES = tuple(names.split() for names in (
    "Alice Amélie Anna Barbara Camille Carmen Christine Claire Elena Elizabeth Emily Emma Helen Inés Isabel Jennifer Jessica "
    "Julia Karen Katharina Laura Linda Lisa Lucía Margaret Maria María Marie Martina Mary Monika Nancy Olivia Patricia Petra "
    "Sarah Sofia Sophie Susan Ursula",
    "Andrew Anthony Antoine Bob Brian Carlos Charles Daniel David Edward François George Hans Henri James Jean John Jorge Joseph "
    "José Jürgen Kenneth Klaus Luis Matthew Michael Michel Miguel Paul Pedro Peter Philippe Pierre Richard Robert Stefan Thomas "
    "William Wolfgang",
    "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    "Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей"))
FIRST_NAME = "|".join(name for names in FIRST_NAMES for name in names)
#: A letter that is not in lower case.
CAPITAL = rf"[^\W\d_{''.join(c for c in map(chr, range(0x600)) if c.islower())}]"
NAME_WORD = rf"(?:{CAPITAL}['’])?{CAPITAL}[^\W\d_]+"
#: What may stand before a word of a name: initials and particles.
LEADING = rf"(?:{CAPITAL}\. ?|(?:van|von|vom|zu|zum|de|del|della|der|den|di|da|do|dos|du|la|le|bin|ibn|al|el|ter|ten) )*"
ENTITY = re.compile(
    r"(?P<email>(?<![\w.+-])[\w+-]+(?:\.[\w+-]+)*+@[\w-]+(?:\.[\w-]+)+)"
    r"|(?P<secret>(?<![\w-])(?:AKIA[0-9A-Z]{12,}|gh[a-z]_\w{20,}|sk-[\w-]{16,}|xox[a-z]-[\w-]{10,}))"
    r"|(?i:\b(?:token|password|passwd|pwd|secret|api[_-]?key|access[_-]?key)\b[\"']?\s{0,3}[=:]\s{0,3}[\"']?)(?P<assigned>[^\s\"',;<>]{6,})"
    r"|(?P<iban>\b[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?\b)"
    r"|(?P<ip>(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\w))"
    r"|(?P<card>(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-]))"
    r"|(?P<ssn>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]))"
    r"|(?P<date>(?<![\w.])(?:(?:19|20)\d\d(?P<sep>[-./])(?:0?[1-9]|1[0-2])(?P=sep)(?:0?[1-9]|[12]\d|3[01])"
    r"|(?:0?[1-9]|[12]\d|3[01])(?P<mark>[-./])(?:0?[1-9]|[12]\d|3[01])(?P=mark)(?:19|20)\d\d)(?!\d))"
    r"|(?P<phone>(?<![\w.])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?![\w-]))"
    rf"|\b(?:(?:{'|'.join(TITLES)})\b\.? )+(?P<name>{LEADING}{NAME_WORD}(?:[ -]{LEADING}{NAME_WORD})*)"
    rf"|\b(?P<person>(?:{FIRST_NAME})(?:[ -]{LEADING}{NAME_WORD})+)")
KINDS = tuple(name for name in ENTITY.groupindex if name not in ("sep", "mark"))
#: The parts of a name that are replaced: its capitalised words and initials.
NAME_PART = re.compile(rf"(?<![^\W\d_]){CAPITAL}[^\W\d_]*+(?!['’]{CAPITAL})")
#: Every entity has one of these, so texts without them need no search.
TRIGGER = re.compile(rf"[\d@]|\b(?:{'|'.join(TITLES)}|{FIRST_NAME})\b|AKIA|gh[a-z]_|sk-|xox[a-z]-|(?i:password|passwd|pwd|secret|token|key)")


def luhn(digits: str) -> int:
    """What is missing to a multiple of ten in the card number check sum."""
    total = sum(sum(divmod(int(d) * (2 if i % 2 else 1), 10)) for i, d in enumerate(reversed(digits)))
    return -total % 10


def substitute(value: str, key: bytes, kind: str, keep: frozenset[int] = frozenset()) -> str:
    """``value`` with each letter and digit moved within its class, but for the positions in ``keep``."""
    out, state = [], blake2b(kind.encode(), key=key, digest_size=8)
    places = HEX_PLACE if kind == "secret" and re.fullmatch(r"[0-9a-fA-F-]+", value) else PLACE
    for i, char in enumerate(value):
        group, place = places.get(char.lower(), ("", 0))
        if not group or i in keep:
            out.append(char)
            continue
        moved = group[(place + int.from_bytes(state.digest(), "big")) % len(group)]
        out.append(moved.upper() if char.isupper() and len(moved.upper()) == 1 else moved)
        state.update(char.lower().encode())
    return "".join(out)


@lru_cache
def next_first_names(key: bytes) -> dict[str, str]:
    """Another first name of the same list for each, as the key orders them."""
    found = {}
    for names in FIRST_NAMES:
        order = sorted(names, key=lambda name: blake2b(name.encode(), key=key, digest_size=8).digest())
        found.update(zip(order, order[1:] + order[:1], strict=True))
    return found


def surrogate(value: str, kind: str, key: bytes, attempt: int = 0) -> str:
    """The replacement of one value; different values of a kind get different ones by the same ``attempt``."""
    if attempt:
        key = blake2b(attempt.to_bytes(2, "big"), key=key, digest_size=32).digest()
    if kind == "name" and (other := next_first_names(key).get(value.capitalize())):
        return other.upper() if value.isupper() else other
    if kind == "email":
        return substitute(value, key, kind, frozenset(range(value.rindex("."), len(value)))) + ".example"
    if kind == "ip":
        parts, state = [], blake2b(b"ip", key=key, digest_size=8)
        for part in value.split("."):
            parts.append(str((int(part) + int.from_bytes(state.digest(), "big")) % 256))
            state.update(bytes([int(part)]))
        return ".".join(parts)
    if kind == "phone" and value.startswith("+"):
        return substitute(value, key, kind, frozenset(range(re.match(r"\+\d+", value).end())))
    if kind == "iban":
        return substitute(value, key, kind, frozenset((0, 1)))
    if kind == "name":
        return substitute(value, key, kind, frozenset((len(value) - 1,)) if len(value) > 1 else frozenset())
    moved = substitute(value, key, kind)
    if kind == "card":
        digits, fresh = re.sub(r"\D", "", value), re.sub(r"\D", "", moved)
        off = int(digits[-1]) - luhn(digits[:-1] + "0")
        return moved[:-1] + str((luhn(fresh[:-1] + "0") + off) % 10)
    return moved


def entities(text: str) -> Iterator[tuple[str, int, int]]:
    """Kind, start and end of each value in order; number groups count as phones from 9 to 15 digits on.

    Words of a name found after a title count as names in the rest of the text, too.
    """
    if not TRIGGER.search(text):
        return
    values = []
    for found in ENTITY.finditer(text):
        kind = next(name for name in KINDS if found[name] is not None)
        start, end = found.span(kind)
        if kind == "date":
            continue
        if kind != "phone" or 9 <= sum(c.isdigit() for c in found[kind]) <= 15:
            values.append(({"assigned": "secret", "person": "name"}.get(kind, kind), start, end))
    words = {word for kind, start, end in values if kind == "name"
             for word in NAME_PART.findall(text[start:end]) if len(word) > 1}
    known = sorted({form for word in words for form in (word, word.upper(), word.capitalize())}, key=lambda w: (-len(w), w))
    again = re.compile(rf"(?<![^\W\d_])(?:{'|'.join(known)})(?![^\W\d_])(?:[ -](?:{'|'.join(known)})(?![^\W\d_]))*") if known else None
    at = 0
    for kind, start, end in [*values, ("", len(text), len(text))]:
        if again:
            yield from (("name", *found.span()) for found in again.finditer(text, at, start))
        if kind:
            yield kind, start, end
        at = end


def plain(value: str, kind: str) -> str:
    """What all spellings of a value have in common: letters in lower case and digits."""
    return value if kind == "ip" else "+" * value.startswith("+") + "".join(filter(str.isalnum, value.lower()))


def choose_attempts(values: dict[str, tuple[str, str]], key: bytes, most: int = 50) -> dict[str, int]:
    """For values (plain form to spelling and kind) whose first surrogate is taken, the attempt that gives a free one."""
    first = {form: plain(surrogate(value, kind, key), kind) for form, (value, kind) in values.items()}
    used, chosen = Counter(first.values()), {}
    for form in sorted(first):
        if first[form] not in first and used[first[form]] == 1:
            continue
        for attempt in range(1, most):
            new = plain(surrogate(*values[form], key, attempt), values[form][1])
            if new not in first and not used[new]:
                used[first[form]] -= 1
                used[new] += 1
                chosen[form] = attempt
                break
    return chosen


def replace_entities(text: str, key: bytes) -> tuple[str, list[str]]:
    """The text with surrogates, and the kinds found in order."""
    found = list(entities(text))
    values = {plain(part, kind): (part, kind) for kind, a, b in found
              for part in (NAME_PART.findall(text[a:b]) if kind == "name" else [text[a:b]])}
    attempts = choose_attempts(values, key)

    def replaced(value: str, kind: str) -> str:
        return surrogate(value, kind, key, attempts.get(plain(value, kind), 0))

    out, kinds, at = [], [], 0
    for kind, start, end in found:
        value = text[start:end]
        out += text[at:start], (NAME_PART.sub(lambda part: replaced(part[0], "name"), value) if kind == "name"
                                else replaced(value, kind))
        kinds.append(kind)
        at = end
    return "".join(out) + text[at:], kinds


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``doc_id``, ``text`` with surrogates, and the number of values by kind, for every row of ``docs``.

    ``key`` must be kept secret and stay the same as long as surrogates have to
    agree.  Null text stays null and empty text empty, both without values.
    The original values are not in the result.
    """
    secret = blake2b(key.encode(), digest_size=32).digest()

    def replace(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = [(None, []) if t is None else replace_entities(t, secret) for t in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "text": [t for t, _ in done], "n_replaced": [len(k) for _, k in done],
                "kinds": [sorted(set(k)) for _, k in done]})

    return docs.select("doc_id", "text").mapInPandas(
        replace, "doc_id long, text string, n_replaced int, kinds array<string>")
