"""PII kind definitions: candidate patterns and the evidence for or against a match.

The patterns use possessive quantifiers and lookbehinds, so they run in linear time and do not
overflow the stack on texts of any length.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.llm.expressions import find_all, let


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    Every match of ``pattern`` is a candidate. ``hint`` is a prefilter: texts that do not match it
    have no candidates. A candidate of a ``base`` kind that passes ``check`` is always PII. For
    the rest, ``check``, a characteristic format (``form``), a ``gazetteer`` match and a ``cue``
    just before the match are used as weighted evidence.
    """

    name: str
    pattern: str
    hint: str | None = None
    base: bool = False
    check: Callable[[Column], Column] | None = None
    form: str | None = None
    gazetteer: str | None = None
    cue: str | None = None


def _any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _extract_digits(value: Column) -> Column:
    return F.transform(find_all(value, "[0-9]"), lambda digit: digit.cast("int"))


def _is_card_number(value: Column) -> Column:
    def apply_luhn_weight(digit: Column, index_from_right: Column) -> Column:
        return F.when(index_from_right % 2 == 0, digit).otherwise(
            2 * digit - 9 * (digit > 4).cast("int")
        )

    def passes_luhn(digits: Column) -> Column:
        checksum = F.aggregate(
            F.transform(F.reverse(digits), apply_luhn_weight),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        return F.size(digits).between(16, 19) & (checksum % 10 == 0)

    return let(_extract_digits(value), passes_luhn)


def _is_ip_address(value: Column) -> Column:
    octet_pattern = r"^0*+(1?\d?\d?|2[0-4]\d|25[0-5])$"
    return F.forall(F.split(value, r"\."), lambda octet: octet.rlike(octet_pattern))


def _is_phone_number(value: Column) -> Column:
    return F.size(_extract_digits(value)).between(8, 15)


def _is_iban(value: Column) -> Column:
    def update_mod97(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number < 10, 10).otherwise(100) + number) % 97

    rotated = F.regexp_replace(value, "^(.{4})(.*)$", "$2$1")
    return F.aggregate(find_all(rotated, "[0-9A-Z]"), F.lit(0), update_mod97) == 1


# Common given names in English, French, German and Spanish.
_GIVEN_NAMES = _any_of("""
    Alejandro Alice Ana Andreas Andrew Anna Anne Antonio Barbara Bob Camille Carlos Carmen Charles
    Christopher Claire Daniel David Elena Elizabeth Emily Emma Francisco François Hans Isabel
    Jacques James Jane Javier Jean Jennifer Jessica John Jorge José Joseph Juan Julia Jürgen Karen
    Klaus Laura Linda Lucía Luis Lukas Manuel Maria María Marie Mark Martin Mary Matthew Michael
    Michel Miguel Monika Nathalie Nicolas Olivia Pablo Patricia Paul Pedro Peter Petra Philippe
    Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang
""")
# Words indicating that two capitalised words name a place, organisation or role, not a person.
NON_PERSON_WORDS = _any_of("""
    Airport Avenue Bank Center City College Company Corp County Customer Foundation Hospital Inc
    Institute Island Library License Ltd Madam Museum Park President Road School Sir Street Team
    University
""")
# Context words indicating that the following number or code is not a personal identifier.
NON_PII_CUES = _any_of("""
    build checksum commit digest hash invoice isbn md5 order ref reference release revision serial
    sha1 sha256 sku ticket tracking version
""")
_STREET_WORDS = _any_of(
    "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Street St Way"
)
_MONTHS = _any_of("Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec") + "[a-z]{0,6}"
_MAIL_DOMAINS = r"(?i)\b" + _any_of("com de edu es fr gov info io net org uk") + "$"
_MAIL_CUES = _any_of("contact correo courriel e-?mail kontakt mail mailto reach write")
_PHONE_CUES = _any_of(
    "call cell fax handy mobile móvil phone t[eé]l t[eé]l[eé](?:f|ph)on[eo]?"
)
_HOST_CUES = _any_of("address client host ip ipv[46] login server")
_OBFUSCATED_AT = r"(?: ?[\[(](?:at|AT)[\])] ?| (?:at|AT) (?=[\w-]{1,63}+ (?:dot|DOT) ))"
_OBFUSCATED_DOT = r"(?: ?[\[(](?:dot|DOT)[\])] ?| (?:dot|DOT) |\.)"
_DIGIT = "[0-9]"

PII_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        base=True,
        check=Column.isNotNull,
        gazetteer=_MAIL_DOMAINS,
        cue=_MAIL_CUES,
    ),
    PiiKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        hint=_DIGIT,
        base=True,
        check=_is_ip_address,
        cue=_HOST_CUES,
    ),
    PiiKind(
        "card",
        r"[0-9](?:[ -]?[0-9]){15,}+",
        hint=_DIGIT,
        base=True,
        check=_is_card_number,
        # Issuer prefixes of the major card networks.
        gazetteer="^(?:2[2-7]|35|4|5[1-5]|6011|62|65)",
        cue=_any_of("card carte kreditkarte mastercard tarjeta visa"),
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        hint=_DIGIT,
        base=True,
        check=_is_phone_number,
        cue=_PHONE_CUES,
    ),
    PiiKind(
        "spelled_email",
        rf"(?<![\w.+-])[\w.+-]{{1,64}}+{_OBFUSCATED_AT}[\w-]{{1,63}}+"
        rf"(?:{_OBFUSCATED_DOT}[\w-]{{1,63}}+){{1,5}}+",
        hint=r"[tT](?:(?<=[\[(][aA].)[\])]|(?<= [dD][oO].) )",
        form=r"[\[(]",
        gazetteer=_MAIL_DOMAINS,
        cue=_MAIL_CUES,
    ),
    PiiKind(
        "local_phone",
        r"[(0-9](?<![\w+].)[0-9]{1,4}\)?(?:[ ./-]?[0-9]){5,10}+(?![ ./-]?[0-9]|\w)",
        hint=_DIGIT,
        form=r"^(?:(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}|0\d(?:[ .]\d\d){4})$",
        cue=_PHONE_CUES,
    ),
    PiiKind(
        "national_id",
        r"[0-9](?<![\w-].)[0-9]{2}([ -]?)[0-9]{2}\1[0-9]{4}(?![\w-])",
        hint=_DIGIT,
        form=r"^(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)",
        cue=_any_of("dni insurance passport security ssn taxpayer"),
    ),
    PiiKind(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        hint=_DIGIT,
        check=_is_iban,
        gazetteer="^" + _any_of("AT BE CH DE DK ES FI FR GB IE IT LU NL NO PL PT SE"),
        cue=_any_of("account compte cuenta iban konto"),
    ),
    PiiKind(
        "ipv6",
        r"(?<![\w:])(?:\p{XDigit}{1,4}+::?){2,7}\p{XDigit}{1,4}(?![\w:])",
        hint=":",
        form=r"^\p{XDigit}{4}:(?:.*::|:|(?:\w+:){6})",
        cue=_HOST_CUES,
    ),
    PiiKind(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{16,}+",
        hint=_DIGIT,
        # Prefixes of common access key formats.
        gazetteer="^" + _any_of("AIza AKIA gh[opsu]_ glpat- sk- sk_live_ xox[abp]-"),
        cue=_any_of(r"\w*key bearer \w*passw(?:or)?d \w*secret \w*token"),
    ),
    PiiKind(
        "birth_date",
        r"[0-9](?<![\w.].)(?:[0-9]{3}-[01][0-9]-[0-3][0-9]"
        rf"|[0-9]?[./][0-3]?[0-9][./][0-9]{{4}}|[0-9]? {_MONTHS} [0-9]{{4}})\b",
        hint=_DIGIT,
        cue=_any_of("birth birthday born dob geboren nacid[ao] naissance née?"),
    ),
    PiiKind(
        "street_address",
        r"[0-9](?<![\w.-].)[0-9]{0,4}+(?: \p{Lu}\p{Ll}{1,20}+){2,4}+",
        hint=_DIGIT,
        gazetteer=rf" {_STREET_WORDS}\b",
        cue=_any_of("address adresse dirección lives resides"),
    ),
    PiiKind(
        "person",
        r"(\p{Lu}(?<!\p{L}.)\p{Ll}{2,20}+)(?<!Call|Contact|Dear|Hello) "
        r"(?!\1 )\p{Lu}\p{Ll}{1,30}+(?!\p{L})",
        gazetteer=f"^{_GIVEN_NAMES} ",
        cue=_any_of(
            "dear dr frau herr madame monsieur mrs? ms name nombre prof señora? signed"
        ),
    ),
)
