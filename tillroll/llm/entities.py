"""Regex patterns, name lists and normalisation rules for detecting PII in text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names that are not also ordinary words, by script and usual gender.
GIVEN_NAMES = {
    ("Latin", "female"): """
        alice amanda ana anna barbara camille carmen charlotte claire claudia elena elizabeth emily
        emma fatima hannah isabel jane jennifer jessica julia karen katharina laura linda lisa lucía
        margaret maria marie mary maría monika nancy nathalie olivia patricia priya sabine sarah
        sofia sophie susan sylvie ursula""",
    ("Latin", "male"): """
        ahmed alejandro andreas andrew anthony antonio bob carlos charles christopher daniel david
        diego françois george hans jacques james javier john joseph josé juan jürgen klaus luis
        matthew michael miguel mohammed nicolas paul peter philippe pierre rahul richard robert
        stefan steven thomas william wolfgang""",
    (
        "Cyrillic",
        "female",
    ): """
        анастасия анна екатерина елена ирина людмила мария наталья ольга светлана татьяна юлия""",
    (
        "Cyrillic",
        "male",
    ): """
        александр алексей андрей борис владимир дмитрий иван михаил николай павел пётр сергей""",
    ("Greek", "female"): "αικατερίνη βασιλική δήμητρα ελένη ιωάννα μαρία σοφία",
    ("Greek", "male"): "βασίλης γιάννης γιώργος δημήτρης κώστας νίκος χρήστος",
}

# Honorifics that precede a name.
TITLES = "dr dra frau herr miss mlle mme mr mrs ms prof sr sra srta г-жа г-н".split()

WORD_START = r"(?<![\p{L}\p{N}_])"
WORD_END = r"(?![\p{L}\p{N}_])"
OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
HEXTET = r"\p{XDigit}{1,4}"
KEY_CHARACTER = "[A-Za-z0-9/+_-]"

# Order matters: if two patterns match at the same position, the first takes precedence.
PATTERNS = {
    "email": (
        r"[\p{L}\p{N}_][\p{L}\p{N}._%+-]{0,255}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}"
    ),
    "phone": (
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
        r"|\+[1-9]\d{0,2}(?: ?\(\d{1,4}\))?(?:[ .-]?\d){7,12}"
    ),
    "ipv4": rf"(?<!\d\.){OCTET}(?:\.{OCTET}){{3}}(?!\.\d)",
    "ipv6": (
        rf"[23]\p{{XDigit}}{{3}}(?:(?::{HEXTET}){{7}}|(?::{HEXTET}){{0,5}}:(?::{HEXTET}){{1,6}})"
    ),
    "social_security": r"\d{3}-\d{2}-\d{4}",
    "card": r"[2-6]\d{3}(?:[ -]?\d{4}){3}|3\d{3}[ -]?\d{6}[ -]?\d{4,5}",
    "secret": (
        r"(?:A[KS]IA[A-Z0-9]{16}|gh[oprsu]_[A-Za-z0-9]{36}"
        r"""|(?<=(?i:token|secret|password|key)["']?\s{0,3}[=:]\s{0,3}["']?)"""
        rf"(?={KEY_CHARACTER}{{0,255}}\d){KEY_CHARACTER}{{16,256}})"
    ),
}
NUMERIC_KINDS = ("phone", "ipv4", "ipv6", "social_security", "card")
DIGIT_KINDS = ("phone", "social_security", "card")

# Cheap lookaheads let the regex skip most alternatives on ordinary words.
STRUCTURED_ENTITY_PATTERN = (
    f"{PATTERNS['email']}"
    f"|(?=[0-9+(])(?:{'|'.join(PATTERNS[kind] for kind in NUMERIC_KINDS)})"
    f"|(?={KEY_CHARACTER}{{16}}){PATTERNS['secret']}"
)


def given_names() -> list[str]:
    return [name for names in GIVEN_NAMES.values() for name in names.split()]


def extract_name_words(text: Column) -> Column:
    """Extract the distinct words of personal names in `text`, excluding titles.

    A name is a title or a known given name followed by capitalised words.
    """
    word_pattern = r"\p{Lu}['’]?\p{L}{1,40}(?:-\p{Lu}\p{L}{1,40})?"
    title = rf"(?iu:{'|'.join(TITLES)})\.?"
    given_name = f"(?iu:{'|'.join(given_names())})"
    name_pattern = (
        rf"(?=\p{{Lu}}[\p{{L}}-]{{1,12}}+\.? \p{{Lu}}){WORD_START}"
        rf"(?:(?:{title} ){{0,2}}{given_name} (?:{given_name} |\p{{Lu}}\. )?|(?:{title} ){{1,2}}(?:{word_pattern} )?)"
        rf"{word_pattern}{WORD_END}"
    )
    matched_names = F.array_join(
        F.regexp_extract_all(text, F.lit(name_pattern), 0), " "
    )
    words = F.array_distinct(
        F.regexp_extract_all(matched_names, F.lit(word_pattern), 0)
    )
    return F.filter(words, lambda word: ~word.rlike(f"^{title}$"))


def mention_pattern(names: Column) -> Column:
    """Build a regex matching any structured entity or word in `names`, as written or uppercased."""
    name_pattern = F.array_join(F.sort_array(names, asc=False), "|")
    case_variants = F.when(
        F.size(names) > 0, F.concat_ws("|", name_pattern, F.upper(name_pattern))
    )
    alternatives = F.concat_ws("|", F.lit(STRUCTURED_ENTITY_PATTERN), case_variants)
    return F.concat(F.lit(f"{WORD_START}(?:"), alternatives, F.lit(f"){WORD_END}"))


def classify_mention(mention: Column) -> Column:
    """Return a mention's entity type, or `none` for a card number that fails the Luhn check."""
    kind = F.when(F.lower(mention).isin(given_names()), "given_name")
    for name in ("email", *NUMERIC_KINDS):
        is_match = mention.rlike(f"^(?:{PATTERNS[name]})$")
        if name == "card":
            kind = kind.when(
                is_match & (luhn_remainder(extract_digits(mention)) != 0), "none"
            )
        kind = kind.when(is_match, name)
    return kind.when(mention.rlike(rf"\d|^{PATTERNS['secret']}$"), "secret").otherwise(
        "surname"
    )


def normalize_mention(mention: Column, kind: Column) -> Column:
    """Return the canonical value shared by all case and formatting variants of an entity."""
    digits = extract_digits(mention)
    lacks_country_code = (
        (kind == "phone") & ~mention.startswith("+") & (F.length(digits) == 10)
    )
    return (
        F.when(lacks_country_code, F.concat(F.lit("1"), digits))
        .when(kind.isin(*DIGIT_KINDS), digits)
        .otherwise(F.lower(mention))
    )


def extract_digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def luhn_remainder(digits: Column) -> Column:
    """Return the Luhn sum modulo 10, which is 0 if the check digit is valid."""

    def weight_digit(digit: Column, position: Column) -> Column:
        weighted = digit.try_cast("int") * (1 + position % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    values = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return F.aggregate(values, F.lit(0), lambda total, value: total + value) % 10
