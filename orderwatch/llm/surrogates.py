"""Replacing personal data in texts by keyed surrogates of the same kind and form.

Entities are found by pattern: e-mail addresses, card numbers, phone numbers, network addresses,
secrets assigned to a name, and persons introduced by a title. Each is replaced by a surrogate
computed from a secret key and the entity's normal form, so the same entity gets the same
surrogate in every document and spelling (coreference), and nobody without the key can go back.

A surrogate keeps the entity's type and layout: digits become digits between the same
separators, letters become letters of the same case and script (Latin, Cyrillic or Greek), card
numbers keep a valid check digit, and a person gets names of the gender that the title shows.

Two entities must not share a surrogate, and no surrogate may be an entity that the corpus
holds. Both are checked over all distinct entities; those that clash are drawn again with the
next attempt number until none is left. Forms with too few surrogates get longer ones. Few clash,
so the list of their attempts is small; the texts themselves are read once more to be rewritten
and only meet that list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderwatch.llm.columns import once
from orderwatch.sources.staging import stage

#: Titles that introduce a person, by the gender they show, if any.
TITLES = {"m": ("Mr", "Herr", "Monsieur", "Señor", "Господин", "Κύριος"),
          "f": ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Mlle", "Señora", "Госпожа", "Κυρία"),
          "": ("Dr", "Prof")}
TITLE = rf"(?:(?:{'|'.join(t for ts in TITLES.values() for t in ts)})\.? ){{1,5}}"
#: Letters that surrogate names are built from, and the endings of given names, by script.
SCRIPTS = {"Cyrillic": ("бвдзклмнпрст", "аеиоу", {"m": "н", "f": "на"}),
           "Greek": ("βγδκλμνπρστφ", "αεηιο", {"m": "ς", "f": "α"}),
           "Latin": ("bdfgklmnprstv", "aeiou", {"m": "n", "f": "na"})}
#: What each sign of a surrogate is drawn from, by the signs it replaces.
ALPHABETS = {"[0-9]": "0123456789", "[a-z]": "abcdefghijklmnopqrstuvwxyz", "[A-Z]": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
             "[а-яё]": "абвгдежзийклмнопрстуфхцчшщъыьэюя", "[А-ЯЁ]": "АБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЪЫЬЭЮЯ",
             "[α-ωά-ώ]": "αβγδεζηθικλμνξοπρστυφχψω", "[Α-ΩΆ-Ώ]": "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ",
             r"\p{Lu}": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", r"\p{L}": "abcdefghijklmnopqrstuvwxyz", r"\p{N}": "0123456789"}
SIGNS = "!#$%&*+,-./:;<=>?@^_|~"
NAME = r"\p{Lu}[\p{L}'-]{1,40}"
#: Phone numbers by how their digits are grouped. Longer rows of such groups are lists of numbers.
PHONES = (
    r"\+[1-9](?:[ -]?\(?\d\)?){9,14}(?!\d)",
    r"0[1-9](?<pairs>[ .-])\d\d(?:\k<pairs>\d\d){3}(?!\d|\k<pairs>\d)",
    r"\+[1-9]\d{0,2}\.\d(?:\.\d\d){4}(?!\d|\.\d)",
    r"[6-9]\d\d(?<three>[ .-])\d\d(?:\k<three>\d\d){2}(?!\d|\k<three>\d)",
    r"(?:8[ -]?)?(?:\([03-9]\d{1,2}\)|[03-9]\d{1,2})[ -]\d{3}[ -]\d\d[ -]\d\d(?!\d|[ -]\d)",
    r"(?:\(0[1-9]\d{1,3}\)|0[1-9]\d{1,3})[ /-]\d{5,8}(?!\d|[ /-]\d)",
    r"2[1-8]\d{1,2}[ -]\d{6,7}(?!\d|[ -]\d)",
)
#: Network addresses, card numbers and phone numbers; all start with a digit, + or (.
NUMBERS = (
    r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d.]*\d)",
    r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)",
    r"(?<![\d.])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ .-]\d{3,4}[ .-]\d{3,4}(?!\d)",
    rf"(?<![\d.,+])(?<!\d[ /-])(?:{'|'.join(PHONES)})",
)
#: Each pattern first looks at a single character, which rules out most places of a text cheaply.
PATTERNS = (
    r"(?<![\w.+-])[\w.+-]{1,64}+@[\w-]{1,63}(?:\.[\w-]{1,63}){1,6}",
    r"(?<=[\"'])(?<=(?:token|secret|password|api_key|apikey) ?[=:] ?[\"'])[^\"'\s]{8,}(?=[\"'])",
    rf"(?=[+(\d])(?:{'|'.join(NUMBERS)})",
    rf"(?=[{''.join(sorted({t[0] for ts in TITLES.values() for t in ts}))}])\b{TITLE}{NAME}(?: {NAME})?",
)
MENTION = "|".join(PATTERNS)
#: The country code of an international number: one digit, the two-digit codes, else three.
COUNTRY_CODE = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
EMAIL = r"^[\w.+-]{1,64}@[\w-]{1,63}(\.[\w-]{1,63}){1,6}$"
#: Attempts in an entity's own form; each further one makes the surrogate a sign longer.
SAME_FORM_ATTEMPTS = 10


def _units(mention: Column) -> Column:
    """The entities that a mention names: array of (kind, norm).

    All spellings of an entity have one norm: addresses without case, numbers without
    separators, country code and the 0 before an area code, names without case. A person is a
    surname and perhaps a given name, so that later mentions by surname alone still match.
    """
    digits = F.regexp_replace(mention, r"\D", "")
    national = F.regexp_replace(F.regexp_replace(mention, COUNTRY_CODE, ""), r"\D", "")
    phone = F.right(F.regexp_replace(national, "^0(?=[1-9])", ""), F.lit(10))
    titles, names = F.regexp_extract(mention, f"^{TITLE}", 0), F.split(F.regexp_replace(mention, f"^{TITLE}", ""), " ")

    def shows(gender: str) -> Column:
        return titles.rlike(rf"(?:^| )(?:{'|'.join(TITLES[gender])})\.? ")

    def unit(kind: Column | str, norm: Column) -> Column:
        return F.struct((F.lit(kind) if isinstance(kind, str) else kind).alias("kind"), norm.alias("norm"))

    surname = unit("surname", F.lower(F.element_at(names, -1)))
    given = unit(F.when(shows("f"), "given f").when(shows("m"), "given m").otherwise("given"), F.lower(names[0]))
    return (F.when(mention.rlike(EMAIL), F.array(unit("email", F.lower(mention))))
            .when(mention.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), F.array(unit("network", mention)))
            .when(mention.rlike(r"^[\d +()./-]+$") & (F.length(digits) >= 7), F.array(F.when(
                (F.length(digits) >= 13) & ~mention.startswith("+"), unit("card", digits)).otherwise(unit("phone", phone))))
            .when(titles != "", F.when(F.size(names) > 1, F.array(surname, given)).otherwise(F.array(surname)))
            .otherwise(F.array(unit("secret", mention))))


def _draw(seed: Column, place: Column | int, size: int) -> Column:
    place = F.lit(place) if isinstance(place, int) else place
    return F.pmod(F.xxhash64(seed, place), F.lit(size)).cast("int")


def _pick(letters: str, number: Column) -> Column:
    return F.lit(letters).substr(number + 1, F.lit(1))


def _same_layout(kind: Column, norm: Column, seed: Column) -> Column:
    """Digits for digits, letters for letters (hexadecimal for hexadecimal), the rest as it is.

    Secrets without any letter or digit get other signs.
    """
    hexadecimal = norm.rlike("^[0-9a-f]+$")
    signs = (kind == "secret") & ~norm.rlike(r"[\p{L}\p{N}]")

    def drawn(c: Column, i: Column) -> Column:
        new = F.when(hexadecimal & c.rlike("[a-f]"), _pick("abcdef", _draw(seed, i, 6)))
        for letters, alphabet in ALPHABETS.items():
            new = new.when(c.rlike(letters), _pick(alphabet, _draw(seed, i, len(alphabet))))
        return new.when(signs, _pick(SIGNS, _draw(seed, i, len(SIGNS)))).otherwise(c)

    return F.array_join(F.transform(F.split(norm, ""), drawn), "")


def _check_digit(digits: Column) -> Column:
    """The digit that completes a card number under the usual modulus-10 rule."""
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(
        i % 2 == 0, F.floor(c.cast("int") * 2 / 10) + c.cast("int") * 2 % 10).otherwise(c.cast("int")))
    total = F.aggregate(doubled, F.lit(0).cast("bigint"), lambda a, d: a + d)
    return ((10 - total % 10) % 10).cast("string")


def _stem(seed: Column, syllables: Column, consonants: str, vowels: str) -> Column:
    def syllable(i: Column) -> Column:
        return F.concat(_pick(consonants, _draw(seed, i, len(consonants))), _pick(vowels, _draw(seed, -i, len(vowels))))

    return F.array_join(F.transform(F.sequence(F.lit(1), syllables), syllable), "")


def surrogate(kind: Column, norm: Column, attempt: Column, key: str) -> Column:
    """The replacement of an entity, in its norm's form; late attempts add digits to it."""
    seed = F.sha2(F.concat_ws("\n", F.lit(key), kind, attempt.cast("string"), norm), 256)
    return once(seed, lambda seed: once(
        _same_layout(kind, norm, seed), lambda mapped: _in_form(kind, norm, attempt, seed, mapped)))


def _in_form(kind: Column, norm: Column, attempt: Column, seed: Column, mapped: Column) -> Column:
    """The surrogate that ``seed`` draws, ``mapped`` being the norm with every sign replaced."""
    longer = F.when(attempt < SAME_FORM_ATTEMPTS, "").otherwise(F.array_join(F.transform(
        F.sequence(F.lit(SAME_FORM_ATTEMPTS), F.greatest(attempt, F.lit(SAME_FORM_ATTEMPTS))),
        lambda i: _draw(seed, -i, 10).cast("string")), ""))
    ending = F.substring_index(norm, ".", -1)
    card = F.concat(F.left(norm, F.lit(1)), mapped.substr(F.lit(2), F.length(norm) - 2), longer)
    names = F.when(F.lit(False), norm)
    for script, (consonants, vowels, endings) in SCRIPTS.items():
        ending_of_name = F.when(kind == "given f", endings["f"]).when(kind == "given m", endings["m"]).otherwise("")
        names = names.when(norm.rlike(rf"^\p{{Is{script}}}"),
                           F.concat(_stem(seed, 3 + attempt, consonants, vowels), ending_of_name))
    return (F.when(kind.isin("surname", "given", "given f", "given m"), names.otherwise(F.concat(mapped, longer)))
            .when(kind == "card", F.concat(card, _check_digit(card)))
            .when(kind == "network", F.concat(
                F.concat_ws(".", *[(_draw(seed, i, 254) + 1).cast("string") for i in range(4)]), longer))
            .when(kind == "email", F.concat(longer, F.left(mapped, F.length(norm) - F.length(ending)), ending))
            .otherwise(F.concat(mapped, longer)))


def _rewritten(mention: Column, units: Column, replacements: Column) -> Column:
    """The surrogates of a mention's units in the mention's own layout and case."""
    first, norm = replacements[0], units[0]["norm"]
    total = F.length(F.regexp_replace(mention, r"\D", ""))

    def digit(c: Column, i: Column) -> Column:
        place = F.length(F.regexp_replace(F.left(mention, i + 1), r"\D", "")) - total + F.length(norm)
        return F.when(c.rlike("[0-9]") & (place > 0), first.substr(place, F.lit(1))).otherwise(c)

    shown = F.when(F.substring_index(mention, " ", -1).rlike(r"^\p{Lu}{2,}$"), F.upper(first)).otherwise(F.initcap(first))
    given = F.when(F.size(units) > 1, F.concat(F.lit(" "), F.initcap(F.try_element_at(replacements, F.lit(2)))))
    titles = F.rtrim(F.regexp_extract(mention, f"^{TITLE}", 0))
    return (F.when(units[0]["kind"] == "surname", F.concat(
                titles, F.coalesce(given, F.lit("")), F.lit(" "), shown))
            .when(units[0]["kind"].isin("card", "phone"),
                  F.concat(F.array_join(F.transform(F.split(mention, ""), digit), ""),
                           first.substr(F.length(norm) + 1, F.length(first))))
            .otherwise(first))


def settle_attempts(entities: DataFrame, key: str) -> DataFrame:
    """(kind, norm, attempt) of the entities whose first surrogate clashes.

    ``entities`` holds distinct (kind, norm). Of those that share a surrogate the smallest norm
    keeps it; the others, and any whose surrogate is itself an entity of the corpus, try again.
    Each round writes all entities with their current attempt, so a lost executor costs a reread.
    """
    known = entities.select("kind", F.col("norm").alias("found"), F.lit(True).alias("taken"))
    current = entities.withColumn("attempt", F.lit(0))
    while True:
        drawn = current.withColumn("found", surrogate(F.col("kind"), F.col("norm"), F.col("attempt"), key))
        # The kept one of equal surrogates is the one settled first.
        first = F.min(F.struct("attempt", "norm")).over(Window.partitionBy("kind", "found"))["norm"]
        judged = stage(drawn.join(known, ["kind", "found"], "left").withColumn(
            "again", F.col("taken").isNotNull() | (F.col("norm") != first)), "surrogates", view=False)
        if judged.where("again").isEmpty():
            return judged.where("attempt > 0").select("kind", "norm", "attempt")
        current = judged.select("kind", "norm", (F.col("attempt") + F.col("again").cast("int")).alias("attempt"))


def replace_private(documents: DataFrame, key: str, doc_id: str = "doc_id", text: str = "text",
                    replaced: str = "n_replaced") -> DataFrame:
    """``documents`` with every entity in ``text`` replaced, and how many mentions were.

    All rows and other columns stay as they are, repeated rows too; null texts stay null with 0
    replaced. A column that already has the name ``replaced`` is replaced.
    """
    work = "_private"
    while any(c.startswith(work) for c in documents.columns):
        work += "_"
    mentions = F.when(F.col(text).rlike(MENTION), F.regexp_extract_all(F.col(text), F.lit(MENTION), F.lit(0)))
    found = stage(documents.select(F.col(doc_id).alias("id"), F.explode(mentions).alias("mention"))
                  .select("id", F.explode(_units(F.col("mention"))).alias("unit")).select("id", "unit.*")
                  .distinct(), "mentions", view=False)
    retried = settle_attempts(found.select("kind", "norm").distinct(), key)
    # Per document: entities that don't use their first surrogate. A document has few of them.
    attempts = stage(found.join(retried, ["kind", "norm"]).groupBy(F.col("id").alias(f"{work}_id")).agg(
        F.map_from_entries(F.collect_list(F.struct(F.concat_ws("\n", "kind", "norm"), "attempt"))).alias(f"{work}_tries")),
        "surrogate_attempts", view=False)

    def replacement(mention: Column) -> Column:
        def one(unit: Column) -> Column:
            name = F.concat_ws("\n", unit["kind"], unit["norm"])
            attempt = F.coalesce(F.try_element_at(F.col(f"{work}_tries"), name), F.lit(0))
            return surrogate(unit["kind"], unit["norm"], attempt, key)

        return once(_units(mention), lambda units: once(
            F.transform(units, one), lambda new: _rewritten(mention, units, new)))

    between = F.split(F.col(text), MENTION, -1)
    joined = documents.join(attempts, documents[doc_id] == attempts[f"{work}_id"], "left")
    return (joined.withColumn(f"{work}_found", mentions)
            .withColumn(text, F.when(F.col(f"{work}_found").isNull(), F.col(text)).otherwise(F.array_join(
                F.zip_with(between, F.transform(f"{work}_found", replacement),
                           lambda plain, new: F.concat(plain, F.coalesce(new, F.lit("")))), "")))
            .withColumn(replaced, F.coalesce(F.size(f"{work}_found"), F.lit(0)))
            .drop(f"{work}_found", f"{work}_tries", f"{work}_id"))
