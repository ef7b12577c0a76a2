"""PII detection patterns, and the alphabets and names used to generate surrogates."""

from __future__ import annotations

# Common given names, by script and gender.
GIVEN_NAMES = {
    ("latin", "female"): (
        "Alice Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Hannah Isabel Jane Jennifer Julia Laura"
        " Linda Lucía Maria Marie Mary Olivia Sarah Sophie Susan Ursula"
    ).split(),
    ("latin", "male"): (
        "Andrew Antonio Carlos Charles Daniel David François George Hans Jacques James Javier John José Juan Klaus"
        " Louis Michael Paul Peter Pierre Richard Robert Stefan Thomas William"
    ).split(),
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("greek", "female"): "Αικατερίνη Βασιλική Ελένη Μαρία Σοφία".split(),
    ("greek", "male"): "Γεώργιος Δημήτρης Ιωάννης Κωνσταντίνος Νίκος".split(),
}
# Gendered suffixes of Russian, Polish, Czech and Greek surnames.
SURNAME_ENDING = r"(?<=..)(?:ов|ова|ев|ева|ин|ина|ский|ская|ski|ska|ová|ος|ου|ης)$"
# Country codes by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE RS",
    24: "CZ ES RO SA SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC",
    28: "CY HU PL",
    29: "BR UA",
    31: "MT",
}

# (character class, replacement alphabet) pairs. The first matching class is used.
WORD_ALPHABETS = (
    (r"\p{N}", "0123456789"),
    ("[aeiouàáâäèéêëìíîïòóôöùúûü]", "aeiou"),
    ("[аеёиоуыэюя]", "аеиоу"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрстф"),
    ("[αεηιουωάέήίόύώ]", "αεηιου"),
    (r"\p{IsGreek}", "βγδζθκλμνπρτφχ"),
    (r"\p{IsArabic}", "ابتجحدرزسشعفقكلمنهوي"),
    (r"\p{IsHan}", "王李张刘陈杨黄赵吴周明华伟芳静文"),
    (r"\p{L}", "bcdfghjklmnprstvwz"),
)
HEX_ALPHABETS = (("[0-9]", "0123456789"), ("[a-f]", "abcdef"))
SECRET_ALPHABETS = (
    *HEX_ALPHABETS,
    ("[A-F]", "ABCDEF"),
    (r"\p{Lu}", "GHIJKLMNOPQRSTUVWXYZ"),
    (r"\p{L}", "ghijklmnopqrstuvwxyz"),
    ("[^-_./=]", "!#$%&*+"),
)

_GIVEN_NAME = (
    "(?:" + "|".join(name for names in GIVEN_NAMES.values() for name in names) + ")"
)
_SURNAME = r"(?:O'|Ma?c)?\p{Lu}\p{Ll}{1,30}(?:-\p{Lu}\p{Ll}{1,30})?"
_TITLE = r"(?:Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Mme|Mlle|Monsieur|Madame|Sr|Sra|Señor|Señora)\.? "
_NAME_SEPARATOR = rf" (?:\p{{Lu}}\. )?(?!{_TITLE})"
_IBAN = "|".join(
    rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[0-9A-Z]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES.items()
)
_HEXTET = r"\p{XDigit}{1,4}"
# Full form, or zero-compressed after at least two groups. Shorter forms look like identifiers in source code.
_IPV6 = rf"{_HEXTET}(?:(?::{_HEXTET}){{7}}|(?::{_HEXTET}){{1,5}}:(?::{_HEXTET}){{1,5}})"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_SECRET_ASSIGNMENT = (
    r"""(?i:password|passwd|pwd|secret|token|api[_-]?key)["']? {0,3}[=:] {0,3}["']?"""
)

# A format is a sequence of (pattern, entity kind) parts. Parts whose kind is None are left unchanged.
# Formats are grouped by a cheap prefix lookahead, and the first matching format is used.
MentionFormat = tuple[tuple[str, str | None], ...]
_FIRST_NAME: MentionFormat = ((f"(?:{_TITLE})?", None), (_GIVEN_NAME, "given_name"))
_TITLED_NAME: MentionFormat = (
    (f"(?:{_TITLE}){{1,3}}+(?!{_GIVEN_NAME} )", None),
    (_SURNAME, "surname"),
)
_LAST_NAME: MentionFormat = ((_NAME_SEPARATOR, None), (_SURNAME, "surname"))
MENTION_FORMATS: dict[str, tuple[MentionFormat, ...]] = {
    r"[^\s@]{1,64}+@": (
        (
            (
                r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,24}",
                "email",
            ),
        ),
    ),
    rf"{_HEXTET}+:": (
        ((_IPV6, "ipv6"),),
        ((r"\p{XDigit}{2}(?::\p{XDigit}{2}){5}", "mac_address"),),
    ),
    r"[A-Z]{2}\d": (((_IBAN, "iban"),),),
    r"[\d+(]": (
        ((r"\d{4}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5}", "card"),),
        ((r"\d{3}-\d\d-\d{4}", "national_id"),),
        ((rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)", "ip"),),
        (
            (r"(?:\+\d{1,3}[ .-]?)?", None),
            (r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}", "phone"),
        ),
        ((r"\+(?:[17]|\d\d)[ .-]?", None), (r"\d(?:[ .-]?\d){6,12}", "phone")),
    ),
    "[AaGgPpSsTt]": (
        (("AKIA|ASIA", None), ("[A-Z0-9]{16}", "secret")),
        (("gh[pousr]_", None), ("[A-Za-z0-9]{36}", "secret")),
        (
            (_SECRET_ASSIGNMENT, None),
            (r"""(?=[-_./=]*+[^\s"'])[^\s"']{6,}+""", "secret"),
        ),
    ),
    r"\p{Lu}": (
        (*_FIRST_NAME, ("[ -]", None), (_GIVEN_NAME, "given_name"), *_LAST_NAME),
        (*_FIRST_NAME, *_LAST_NAME),
        _FIRST_NAME,
        (*_TITLED_NAME, *_LAST_NAME),
        _TITLED_NAME,
    ),
}


def mention_pattern() -> str:
    """Build a regex without capture groups that matches any mention format at word boundaries."""

    def build_alternation(formats: tuple[MentionFormat, ...]) -> str:
        return "|".join(
            "".join(f"(?:{pattern})" for pattern, _ in fmt) for fmt in formats
        )

    return _with_word_boundaries(
        "|".join(
            f"(?={prefix})(?:{build_alternation(formats)})"
            for prefix, formats in MENTION_FORMATS.items()
        )
    )


def surname_pattern() -> str:
    """Build a regex that matches any surname-like word, without requiring a preceding title or given name."""
    return _with_word_boundaries(_SURNAME)


def _with_word_boundaries(pattern: str) -> str:
    return rf"(?<![\p{{L}}\p{{N}}])(?:{pattern})(?![\p{{L}}\p{{N}}])"
