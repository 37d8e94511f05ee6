"""Detection and redaction of personally identifiable information (PII) by anchor expansion.

One Aho-Corasick pass finds the anchors in a text: at-signs, digits, plus signs, URL schemes and
keywords. A small parser for each PII kind then expands the anchor to a candidate span and validates
it. Each parser resumes after its previous candidate, so spans of the same kind never overlap and
run time is linear in the text length.
"""

import string
from collections.abc import Callable
from functools import partial

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from pairpick.llm.tasks import Batches, select_ids_and_texts, pieces

# Allowed characters for each part of a span. Parsers receive ASCII-lowercased text.
DIGITS = string.digits
ALPHANUMERIC = string.ascii_lowercase + DIGITS
EMAIL_LOCAL_CHARS = ALPHANUMERIC + "._%+-"
DOMAIN_LABEL_CHARS = ALPHANUMERIC + "-"
PHONE_CHARS = DIGITS + " ().-"
URL_CHARS = ALPHANUMERIC + "-._~:/?#@!$&*+,;=%"
SECRET_CHARS = ALPHANUMERIC + "-._~+/=!@#$%&*"

# Multi-character anchors.
SCHEMES = ("http://", "https://", "ftp://", "sftp://", "ssh://")
ACCOUNT_KEYWORDS = ("account", "acct", "iban", "passport", "ssn")
SECRET_KEYWORDS = ("api_key", "apikey", "passwd", "password", "secret", "token")
ACCESS_KEY_PREFIX = "akia"

# Optional words between a keyword and its account number.
NUMBER_WORDS = ("number", "no.", "no", "id")
# Substrings that mark a URL as user-specific.
PERSONAL_URL_MARKERS = (
    "/~",
    "/profile/",
    "/user/",
    "/users/",
    "email=",
    "token=",
    "user=",
    "user_id=",
)

SPANS = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
SPANS_DDL = "array<struct<kind: string, start: long, end: long>>"

Span = tuple[str, int, int]
# A parser maps (text, anchor start, anchor end) to (candidate start, candidate end, is_valid).
ParseResult = tuple[int, int, bool]
Parser = Callable[[str, int, int], ParseResult]


def _skip_chars(text: str, at: int, allowed: str) -> int:
    while at < len(text) and text[at] in allowed:
        at += 1
    return at


def _parse_delimited_parts(
    text: str, at: int, allowed: str, delimiters: str, most: int = -1
) -> tuple[list[str], int]:
    """Return up to ``most`` runs of ``allowed``, split by single delimiters, and the end offset."""
    parts, end = [], at
    while len(parts) != most and (part_end := _skip_chars(text, at, allowed)) > at:
        parts.append(text[at:part_end])
        end, at = part_end, part_end + 1
        if end == len(text) or text[end] not in delimiters:
            break
    return parts, end


def _starts_word(text: str, at: int) -> bool:
    return at == 0 or not text[at - 1].isalnum()


def _passes_luhn(digits: str) -> bool:
    terms = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(term // 10 + term % 10 for term in terms) % 10 == 0


def _is_iban(code: str) -> bool:
    if not (15 <= len(code) <= 34 and code[:2].isalpha() and code[2:4].isdigit()):
        return False
    return int("".join(str(int(char, 36)) for char in code[4:] + code[:4])) % 97 == 1


def _parse_email(text: str, at: int, after: int) -> ParseResult:
    start = at
    while start and text[start - 1] in EMAIL_LOCAL_CHARS:
        start -= 1
    labels, end = _parse_delimited_parts(text, after, DOMAIN_LABEL_CHARS, ".")
    return (start, end, True) if len(labels) > 1 else (at, after, False)


def _parse_ip(text: str, at: int, after: int) -> ParseResult:
    octets, end = _parse_delimited_parts(text, at, DIGITS, ".", most=4)
    values = (int(octet.lstrip("0")[:4] or 0) for octet in octets)
    return at, end, len(octets) == 4 and max(values) <= 255


def _parse_card(text: str, at: int, after: int) -> ParseResult:
    groups, end = _parse_delimited_parts(text, at, DIGITS, " -")
    digits = "".join(groups)
    return at, end, 16 <= len(digits) <= 19 and _passes_luhn(digits)


def _parse_phone(text: str, at: int, after: int) -> ParseResult:
    number = text[at : _skip_chars(text, after, PHONE_CHARS)].rstrip(" ().-")
    return at, at + len(number), 8 <= sum(map(str.isdigit, number)) <= 15


def _parse_url(text: str, at: int, after: int) -> ParseResult:
    address = text[after : _skip_chars(text, after, URL_CHARS)].rstrip(".,;:!?")
    userinfo, _, host = address.partition("/")[0].rpartition("@")
    is_personal = bool(userinfo) or any(
        marker in address for marker in PERSONAL_URL_MARKERS
    )
    return at, after + len(address), is_personal and host[:1].isalnum()


def _parse_account(text: str, at: int, after: int) -> ParseResult:
    start = _skip_chars(text, after, " _")
    start += next(
        (len(word) for word in NUMBER_WORDS if text.startswith(word, start)), 0
    )
    start = _skip_chars(text, start, " :=#")
    if not (_starts_word(text, at) and _starts_word(text, start)):
        return at, after, False
    groups, _ = _parse_delimited_parts(text, start, ALPHANUMERIC, " ", most=9)
    for count in range(1, len(groups) + 1):
        if _is_iban("".join(groups[:count])):
            return start, start + len(" ".join(groups[:count])), True
    groups, end = _parse_delimited_parts(text, start, ALPHANUMERIC, "-")
    code = "".join(groups)
    if len(code) <= 34 and sum(map(str.isdigit, code)) < 6:
        return at, after, False
    return start, end, len(code) <= 34 and text[at:after] != "iban"


def _parse_secret(text: str, at: int, after: int) -> ParseResult:
    if text[at:after] == ACCESS_KEY_PREFIX:
        end = _skip_chars(text, after, ALPHANUMERIC)
        return at, end, _starts_word(text, at) and end - at == 20
    separator_pos = _skip_chars(text, after, " \"'")
    if not text.startswith(("=", ":"), separator_pos):
        return at, after, False
    start = _skip_chars(text, separator_pos + 1, " \"'")
    value = text[start : _skip_chars(text, start, SECRET_CHARS)].rstrip(".")
    return start, start + len(value), len(value) >= 6 and not value.isalpha()


# Parser and anchors for each PII kind. Key order determines the output order of spans.
PII_DETECTORS: dict[str, tuple[Parser, tuple[str, ...]]] = {
    "email": (_parse_email, tuple(f"{char}@" for char in EMAIL_LOCAL_CHARS)),
    "ip": (_parse_ip, tuple(DIGITS)),
    "card": (_parse_card, tuple(DIGITS)),
    "phone": (_parse_phone, tuple(f"+{digit}" for digit in DIGITS)),
    "url": (_parse_url, SCHEMES),
    "account": (_parse_account, ACCOUNT_KEYWORDS),
    "secret": (_parse_secret, (*SECRET_KEYWORDS, ACCESS_KEY_PREFIX)),
}


def build_anchor_automaton() -> ahocorasick.Automaton:
    """Build an automaton that maps each anchor to its length and candidate PII kinds."""
    automaton = ahocorasick.Automaton()
    for kind, (_, anchors) in PII_DETECTORS.items():
        for anchor in anchors:
            _, kinds = automaton.get(anchor, (0, ()))
            automaton.add_word(anchor, (len(anchor), (*kinds, kind)))
    automaton.make_automaton()
    return automaton


def find_spans(text: str, automaton: ahocorasick.Automaton) -> list[Span]:
    """Return end-exclusive ``(kind, start, end)`` code point spans, ordered by kind, then start."""
    text = text.encode().lower().decode()
    spans_by_kind: dict[str, list[Span]] = {kind: [] for kind in PII_DETECTORS}
    scan_offsets = dict.fromkeys(PII_DETECTORS, 0)
    for last_pos, (length, kinds) in automaton.iter(text):
        for kind in kinds:
            if last_pos + 1 - length >= scan_offsets[kind]:
                start, end, valid = PII_DETECTORS[kind][0](
                    text, last_pos + 1 - length, last_pos + 1
                )
                if valid:
                    spans_by_kind[kind].append(
                        (kind, max(start, scan_offsets[kind]), end)
                    )
                scan_offsets[kind] = end
    return [span for spans in spans_by_kind.values() for span in spans]


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _scan_batches(redact: bool, batches: Batches) -> Batches:
    automaton = build_anchor_automaton()
    for batch in pieces(batches):
        texts = batch["text"].to_pylist()
        spans = [find_spans(text, automaton) for text in texts]
        columns = {"doc_id": batch["doc_id"], "spans": pa.array(spans, SPANS)}
        if redact:
            columns["redacted"] = pa.array(
                map(_redact_spans, texts, spans), pa.string()
            )
        yield pa.record_batch(columns)


def find_personal_data(docs: DataFrame, redact: bool = False) -> DataFrame:
    """Return ``doc_id, spans`` for every row without a shuffle; see :func:`find_spans`.

    The kinds are ``email``; ``ip`` (four octets up to 255); ``card`` (16 to 19 digits that pass the
    Luhn check); ``phone`` (a plus sign and 8 to 15 digits); ``url`` (a URL with userinfo or a
    user-specific marker); ``account`` (a number or valid IBAN after a keyword); and ``secret`` (an
    assigned password or token, or an access key). Invalid candidates are dropped without retrying
    their substrings.

    If ``redact`` is set, a ``redacted`` column is added in which each group of overlapping spans is
    replaced by the first span's kind, such as ``<EMAIL>``. Null text is treated as empty and has no
    spans. Duplicate rows and rows with a null ID are processed normally, and empty input returns
    no rows.
    """
    schema = f"doc_id long, spans {SPANS_DDL}" + (", redacted string" if redact else "")
    return select_ids_and_texts(docs).mapInArrow(partial(_scan_batches, redact), schema)
