"""PII kind definitions: candidate span patterns and the labelers that vote on their matches.

A labeler votes 1 for PII, -1 for non-PII, or 0 to abstain. Patterns use possessive quantifiers and
are anchored at the start of a run wherever this does not affect the matches, so they run in linear
time with constant stack depth on any input.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two labelers of each type: regex, gazetteer and context.
LABELERS = ("format", "boundary", "listed", "excluded", "cue", "counter_cue")

# Features used by the span classifier in addition to the labeler votes.
SPAN_FEATURES = ("quoted", "after_label", "starts_sentence", "long")

CONTEXT_CHARACTERS = 40

# Common given names in English, German, French and Spanish.
GIVEN_NAMES = (
    """Alejandro Alice Andreas Andrew Anna Anthony Antonio Barbara Camille Carlos Carmen
Charles Christopher Claire Daniel David Elizabeth Emily Emma Francisco François Hans Helen Isabel
Jacques James Jane Javier Jean Jennifer Jessica John José Joseph Juan Julia Jürgen Karen Klaus Laura
Linda Lisa Louis Lucía Luis Manuel Margaret Maria María Marie Mary Matthew Michael Michel Miguel
Monika Nancy Nathalie Nicolas Olivia Pablo Patricia Paul Peter Petra Philippe Pierre Richard Robert
Sabine Sarah Sophie Stefan Steven Susan Thomas Ursula William Wolfgang""".split()
)

# Words that typically precede a person's name.
NAME_CUES = "Author Contact Dear Dr Frau Herr Madame Monsieur Mr Mrs Ms Name Señor Señora".split()

# Street name suffixes.
STREET_TYPES = (
    "Avenue Boulevard Court Drive Lane Place Road Square Street Terrace Way".split()
)

# Words indicating that a capitalised phrase is not a person's name.
INSTITUTIONS = (
    "Airport Bank College Company Foundation Hospital License University".split()
)

# Words indicating that the following number or code is not a personal identifier.
COUNTER_CUES = (
    "build checksum commit hash invoice isbn order release serial sku version".split()
)

# Common top-level domains.
TOP_LEVEL_DOMAINS = "com de edu es eu fr gov info io net org uk".split()


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    ``pattern`` extracts candidate spans. It can only match text containing one of the ``marks``, or
    a digit if the kind is ``numeric``, so other texts are skipped. ``well_formed`` strictly
    validates a span and returns null to abstain. ``listed`` and ``excluded`` are gazetteer patterns
    matched within the span, and ``cues`` are keywords that appear shortly before it. A well-formed
    span of a ``base`` kind is always treated as PII, regardless of the other labelers' votes.
    """

    name: str
    pattern: str
    well_formed: Callable[[Column], Column] = lambda span: F.lit(None).cast("boolean")
    listed: str | None = None
    excluded: str | None = None
    cues: str = ""
    marks: tuple[str, ...] = ()
    numeric: bool = False
    base: bool = False

    def votes(
        self, span: Column, left_context: Column, right_context: Column
    ) -> Column:
        """Return the votes of the ``LABELERS`` for a span, given its surrounding context."""

        def match_gazetteer(pattern: str | None) -> Column:
            return span.rlike(pattern).cast("int") if pattern else F.lit(0)

        def follows_cue(words: list[str]) -> Column:
            return left_context.rlike(
                rf"(?iU){_build_keyword_pattern(words)}(\W+\w+){{0,2}}\W*\z"
            ).cast("int")

        is_partial_token = left_context.rlike(
            r"([\p{L}\d]|\d[.-])\z"
        ) | right_context.rlike(r"\A([\p{L}\d]|[.-]\d)")
        return F.array(
            F.coalesce(2 * self.well_formed(span).cast("int") - 1, F.lit(0)),
            -is_partial_token.cast("int"),
            match_gazetteer(self.listed),
            -match_gazetteer(self.excluded),
            follows_cue(self.cues.split()),
            -follows_cue(COUNTER_CUES),
        )


def extract_span_features(span: Column, left_context: Column) -> Column:
    """Return the ``SPAN_FEATURES`` of a span as an array of 0/1 flags."""
    flags = [
        left_context.rlike(r"""["'<(]\z"""),
        left_context.rlike(r"[:=]\W{0,3}\z"),
        left_context.rlike(r"(\A|[.!?] |\n)\z"),
        F.length(span) > 24,
    ]
    return F.array(*flags).cast("array<int>")


def _build_keyword_pattern(words: list[str]) -> str:
    return rf"\b(?:{'|'.join(map(re.escape, words))})\b"


def _extract_digits(span: Column) -> Column:
    return F.regexp_extract_all(span, F.lit("[0-9]"), 0)


def _has_valid_octets(span: Column) -> Column:
    octet_pattern = r"\A0*(25[0-5]|2[0-4]\d|1?\d?\d)\z"
    return F.forall(F.split(span, r"\."), lambda octet: octet.rlike(octet_pattern))


def _passes_luhn(span: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (1 + position % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    checksum = F.aggregate(
        F.transform(F.reverse(_extract_digits(span)), weight_digit),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.size(_extract_digits(span)).between(14, 19) & (checksum % 10 == 0)


def _passes_mod_97(span: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        return F.concat(remainder.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    rotated = F.concat(F.substring(span, 5, 64), F.substring(span, 1, 4))
    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit(r"\w"), 0), F.lit(0), update_remainder
        )
        == 1
    )


def _true_if_matches(pattern: str) -> Callable[[Column], Column]:
    return lambda span: F.when(span.rlike(pattern), True)


_LOCAL_PART = "[A-Za-z0-9._%+-]"
_CAPITALISED = r"\p{Lu}\p{Ll}++"
_AT = r"(?: ?\[at\] ?| ?\(at\) ?)"
_DOT = r"(?: ?\[dot\] ?| ?\(dot\) ?| dot )"
_GIVEN_NAME = _build_keyword_pattern(GIVEN_NAMES)
_MAIL_CUES = "contact correo courriel email mail write"
_PHONE_CUES = "call fax mobile phone tel telefon teléfono telephone téléphone"

PII_KINDS = (
    PiiKind(
        "email",
        rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        well_formed=lambda span: F.lit(True),
        listed=rf"(?i){_build_keyword_pattern(TOP_LEVEL_DOMAINS)}\z",
        cues=_MAIL_CUES,
        marks=("@",),
        base=True,
    ),
    PiiKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        well_formed=_has_valid_octets,
        cues="address client host ip server",
        numeric=True,
        base=True,
    ),
    PiiKind(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        well_formed=_passes_luhn,
        # Major card network prefixes, in a number of valid card length.
        listed=r"\A(4\d|5[1-5]|3[47]|6[05])([ -]?\d){12,17}\z",
        cues="amex card carte karte mastercard tarjeta visa",
        numeric=True,
        base=True,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        well_formed=lambda span: F.size(_extract_digits(span)).between(10, 15),
        # Calling codes for North America, France, Spain, the UK, Germany and Mexico.
        listed=r"\A\+(1|33|34|44|49|52)\b",
        cues=_PHONE_CUES,
        numeric=True,
        base=True,
    ),
    PiiKind(
        "local_phone",
        r"(?:\(\d{2,4}\) ?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}",
        well_formed=_true_if_matches(
            r"\A(\([2-9]\d\d\) ?|[2-9]\d\d-)[2-9]\d\d-\d{4}\z"
        ),
        # Toll-free numbers belong to businesses.
        excluded=r"\A\(?8(00|33|44|55|66|77|88)\b",
        cues=_PHONE_CUES,
        numeric=True,
    ),
    PiiKind(
        "national_id",
        r"\d{3}-\d{2}-\d{4}",
        well_formed=lambda span: ~span.rlike(r"\A(000|666|9)|-00-|-0000"),
        cues="security ssn taxpayer",
        numeric=True,
    ),
    PiiKind(
        "iban",
        r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3}\b)?",
        well_formed=_passes_mod_97,
        listed=r"\A(AT|BE|CH|DE|ES|FR|GB|IE|IT|NL|PL|PT|SE)",
        cues="account compte cuenta iban konto",
        numeric=True,
    ),
    PiiKind(
        "birth_date",
        r"\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4}",
        cues="birth birthday born dob geboren nacida nacido naissance",
        numeric=True,
    ),
    PiiKind(
        "address",
        rf"\d{{1,5}}(?: {_CAPITALISED}){{2,4}}",
        listed=_build_keyword_pattern(STREET_TYPES),
        cues="address lives living resides",
        numeric=True,
    ),
    PiiKind(
        "secret",
        r"(?<![\w-])(?=[\w-]{20})[A-Za-z_-]*+\d[\w-]*+",
        well_formed=lambda span: F.when(~span.rlike(r"[A-Za-z]\d|\d[A-Za-z]"), False),
        # API key prefixes used by well-known services.
        listed=r"\A(AIza|AKIA|gh[opsu]_|glpat-|sk[-_]|xox[abp]-)",
        cues="api_key apikey bearer key password secret token",
        numeric=True,
    ),
    PiiKind(
        "spelled_email",
        rf"(?<![\w.+-])[\w.+-]++(?:{_AT}[\w-]++(?:(?:{_DOT}|\.)[\w-]++)++"
        rf"| at [\w-]++(?:{_DOT}[\w-]++)++)",
        well_formed=_true_if_matches(_AT),
        listed=rf"(?i){_build_keyword_pattern(TOP_LEVEL_DOMAINS)}\z",
        cues=_MAIL_CUES,
        marks=("[at]", "(at)", "[dot]", "(dot)", " dot "),
    ),
    PiiKind(
        "person",
        # Two or three capitalised words that do not start at a cue or just before a full name.
        rf"{_CAPITALISED}(?= \p{{Lu}})(?<!{_build_keyword_pattern(NAME_CUES)})"
        rf"(?:(?<={_GIVEN_NAME})|(?! {_GIVEN_NAME} \p{{Lu}}))(?: {_CAPITALISED}){{1,2}}",
        listed=rf"\A{_GIVEN_NAME}",
        excluded=_build_keyword_pattern(INSTITUTIONS + STREET_TYPES),
        cues=" ".join(NAME_CUES),
    ),
)
