"""Replacing personal data with invented values of the same kind.

Every mail address, phone, card, account, network or social security number,
access key and personal name gets a surrogate derived from a secret key, so the
same value reads the same everywhere and texts stay coherent:

- A number keeps its surrogate in whatever format it is written, with or
  without its country code.
- A name is replaced word by word, so ``Mrs Ada Moss``, ``Mrs Moss`` and a later
  ``Moss`` share a surname. Any mention in the text counts, once the text names
  the person with a title or a common given name.

Letters become letters of the same script and case, digits become digits, and
names get an ending that fits their gender. Surrogates are checked against each
other and against all real values; those that clash are drawn again, so
different values stay different.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.tables import let, stored

FEMALE = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Г-жа"
MALE = "Mr|Herr|Monsieur|Señor|Sr|Г-н"
NEUTRAL = "Dr|Prof|Doctor|Professor"
#: Given names that show a following capitalised word to be a surname.
FEMALE_GIVEN = (
    "Ada|Alice|Amanda|Amy|Anna|Barbara|Carol|Catherine|Elena|Elizabeth|Emily|Emma|Fatima|Hannah|Jennifer|Jessica|"
    "Julia|Karen|Laura|Linda|Margaret|Maria|Mary|Michelle|Nancy|Olivia|Patricia|Rachel|Sandra|Sarah|Sophia|Susan"
)
MALE_GIVEN = (
    "Ahmed|Alexander|Andrew|Anthony|Brian|Carlos|Charles|Christopher|Daniel|David|Edward|George|Hans|Ivan|James|"
    "John|Joseph|José|Kevin|Matthew|Michael|Mohammed|Paul|Peter|Richard|Robert|Stephen|Steven|Thomas|William"
)
NAME = r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}+(?:\p{Lu}\p{Ll}+)?"
FULL_NAME = rf"{NAME}(?:-{NAME})?(?: {NAME}(?:-{NAME})?)?(?!\p{{L}})"
#: How persons are named, by what that says of their gender.
PERSONS = {
    gender: rf"(?=\p{{Lu}})(?<!\p{{L}})(?:(?:{titles})\.? |(?=(?:{given}) \p{{Lu}}))({FULL_NAME})"
    for gender, titles, given in (("f", FEMALE, FEMALE_GIVEN), ("m", MALE, MALE_GIVEN), ("", NEUTRAL, "(?!)"))
}
PERSON = "|".join(PERSONS.values())

HEX = "[0-9A-Fa-f]{1,4}"
KINDS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]+@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    # Four numbers after a word such as "version" are none.
    "ip": r"(?<![\d.])(?<!(?:[Vv]ersion|[Rr]elease|[Bb]uild) )(?:\d{1,3}\.){3}\d{1,3}(?![\d.]*\d)",
    "ipv6": rf"(?<![\w:.])(?:(?:{HEX}:){{7}}{HEX}|(?=[\w:]*\d)(?:{HEX}:){{1,6}}(?::{HEX}){{1,6}})(?![\w:])",
    "account": r"(?<!\w)[A-Z]{2}\d{2}(?=(?:[A-Z ]*\d){8})(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "social": r"(?<![\w+-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "phone": r"(?<![\w+])\+?\d{1,3}[ .-]?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)"
    r"|(?<![\w+])\+\d{1,3}(?:[ .-]?\d{2,4}){3,4}(?!\d)|(?<!\w)\(\d{2,5}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?![\w-])"
    r"|(?<![\w+.,-])(?<!\d )(?:\d{3}(?<gap>[ .-])\d{3}\k<gap>\d{4}|0\d{2,4} \d{3,4} \d{3,4}|0\d(?: \d{2}){4})(?![\w-]| \d)",
    "card": r"(?<![\w-])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?![\w-])",
    "key": r"(?<!\w)(?:AKIA|ASIA)[A-Z0-9]{16}(?!\w)"
    r"|(?<=password=|passwd=|secret=|token=)\S{6,}|(?<=(?:token|secret|password|api_key) = \")[^\"\s]{6,}",
}
BEFORE_KEY = r"(?:password=|passwd=|secret=|token=|(?:token|secret|password|api_key) = \")$"
ANY = "|".join(f"(?:{pattern})" for pattern in KINDS.values())
#: In texts that name a person every capitalised word may be a part of the name.
ANY_OR_NAME = rf"{ANY}|(?<!\p{{L}}){NAME}(?!\p{{L}})"
#: Every text with another value has seven characters like a number's, or one of these.
NUMBER = r"\d[\d .()-]{6}"
SIGNS = ("@", "::", "AKIA", "ASIA", "passw", "secret", "token", "api_key")
#: Letters that stand for each other, by script and case.
ALPHABETS = (
    "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "абвгдежзийклмнопрстуфхцчшщыэюя", "АБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЫЭЮЯ",
    "αβγδεζηθικλμνξοπρστυφχψω", "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ", "0123456789",
)


def _kind(value: Column) -> Column:
    kind = F.lit("key")
    for name in ("phone", "card", "social", "account", "ipv6", "ip", "email"):
        kind = F.when(value.rlike(f"^(?:{KINDS[name]})$"), name).otherwise(kind)
    return kind


def _core(kind: Column, value: Column) -> Column:
    """The part of a value that is replaced, written the same in all of its formats."""
    digits = F.regexp_replace(value, r"\D", "")
    return (
        # Country codes and the zero in their place come before the last nine digits.
        F.when(kind == "phone", F.right(digits, F.lit(9)))
        .when(kind == "card", F.substr(digits, F.lit(2)))
        .when(kind == "social", digits)
        .when(kind == "account", F.substr(F.replace(value, F.lit(" "), F.lit("")), F.lit(3)))
        .when(kind.isin("email", "ipv6"), F.lower(value))
        .otherwise(value)
    )


def _in_format_of(value: Column, core: Column, new: Column) -> Column:
    """``value`` with ``new`` in place of its last letters and digits, of which ``core`` is made."""
    count = lambda text: F.length(F.regexp_replace(text, "[^0-9A-Za-z]", ""))
    kept = count(value) - F.length(core)

    def character(c: Column, i: Column) -> Column:
        place = count(F.left(value, i + 1)) - kept
        return F.when(c.rlike("[0-9A-Za-z]") & (place > 0), F.substr(new, place, F.lit(1))).otherwise(c)

    filled = F.array_join(F.transform(F.split(value, ""), character), "")
    return F.concat(filled, F.substr(new, F.length(core) + 1))


def _redrawn(value: Column, seed: Column) -> Column:
    """The value with each letter and digit replaced by one of the same script and case."""

    def character(c: Column, i: Column) -> Column:
        draw = F.pmod(F.xxhash64(seed, i), F.lit(1 << 30)).cast("int")
        pick = lambda letters: F.substr(F.lit(letters), draw % len(letters) + 1, F.lit(1))
        # Letters of other scripts and accented ones become plain ones.
        out = F.when(c.rlike(r"\p{Lu}"), pick(ALPHABETS[1])).when(c.rlike(r"[\p{L}\p{N}]"), pick(ALPHABETS[0])).otherwise(c)
        for letters in ALPHABETS:
            out = F.when((c != "") & F.contains(F.lit(letters), c), pick(letters)).otherwise(out)
        return F.when(value.rlike("^[0-9a-f:]{6,}$") & c.rlike("[a-f]"), pick("abcdef")).otherwise(out)

    return F.array_join(F.transform(F.split(value, ""), character), "")


def surrogate(kind: Column, core: Column, key: str, attempt: int) -> Column:
    """An invented value in the form of ``core``; another one for each ``attempt``, later ones longer."""
    seed = F.sha2(F.concat_ws("\0", F.lit(key), kind, core, F.lit(str(attempt))), 256)
    more = F.left(seed, F.lit(max(0, attempt - 2)))
    digits, letters = F.translate(more, "abcdef", "123456"), F.translate(more, "0123456789", "ghijklmnop")
    drawn = _redrawn(core, seed)
    octets = [F.pmod(F.xxhash64(seed, F.lit(i)), F.lit(254)) + 1 for i in range(4)]
    return (
        F.when(kind == "ip", F.concat_ws(".", *octets))
        # Reserved domains keep invented addresses from reaching anybody.
        .when(kind == "email", F.concat(F.substring_index(drawn, "@", 1), digits, F.lit("@mail.example.com")))
        .when(kind == "name", F.concat(drawn, letters))
        .when(core.rlike("^A[KS]IA"), F.concat(F.left(core, F.lit(4)), F.substr(drawn, F.lit(5)), digits))
        .otherwise(F.concat(drawn, digits))
    )


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``kind``, ``core`` and a ``surrogate`` of its own for each distinct row of ``entities(kind, core)``.

    Draws again for every surrogate that is also a real value or that another
    value got first, until none clashes. Names get one more letter for their
    gender later, so they are compared with real ones without their last letter.
    """
    real = stored(entities.distinct(), "entities")
    whole = F.when(F.col("kind") == "name", F.left("core", F.length("core") - 1)).otherwise(F.col("core"))
    taken = real.select("kind", whole.alias("surrogate")).distinct()
    done, left, attempt = None, real, 0
    while True:
        tried = stored(left.withColumn("surrogate", surrogate(F.col("kind"), F.col("core"), key, attempt)), "surrogates")
        first = tried.groupBy("kind", "surrogate").agg(F.min("core").alias("core"))
        won = first.join(taken, ["kind", "surrogate"], "left_anti").select("kind", "core", "surrogate")
        done = won if done is None else done.unionByName(won)
        left = stored(tried.drop("surrogate").join(won, ["kind", "core"], "left_anti"), "clashing")
        if left.isEmpty():
            return done
        taken, attempt = taken.unionByName(won.select("kind", "surrogate")), attempt + 1


def _persons(text: Column) -> Column:
    """The words of all names that a text gives with a title or a common given name, each with a gender."""

    def words(gender: str) -> Column:
        names = F.regexp_extract_all(text, F.lit(PERSONS[gender]), F.lit(1))
        return F.transform(
            F.flatten(F.transform(names, lambda name: F.split(name, "[ -]"))),
            lambda word: F.struct(word.alias("value"), F.lit(gender).alias("gender")),
        )

    return F.array_distinct(F.concat(*(words(gender) for gender in PERSONS)))


def _places(text: Column, pattern: str, between: Column) -> Column:
    """Every match of ``pattern`` in order, and whether it stands where a key is given.

    ``between`` is the text split at the matches.
    """

    def with_keyed(values: Column) -> Column:
        keyed = lambda before, value: F.struct(value.alias("value"), before.rlike(BEFORE_KEY).alias("keyed"))
        return F.when(F.size(values) > 0, F.zip_with(F.slice(between, 1, F.size(values)), values, keyed))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), with_keyed)


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``doc_id`` and ``text`` of every document with surrogates in place of personal data.

    ``n_replaced`` counts the places. A null text stays null. Equal texts get
    equal results, also where ids repeat. Where a text names a woman and a man
    of one surname, that word gets one ending in it. Keep ``key`` secret: who
    has it can test guesses.
    """
    text, named = F.col("text"), F.col("text").rlike(PERSON)
    may_hold_values = text.rlike(NUMBER) | text.rlike(f"(?:{HEX}:){{7}}")
    for sign in SIGNS:
        may_hold_values |= F.contains(text, F.lit(sign))

    # Most texts hold nothing that a value needs and are passed over quickly.
    searched = docs.select("doc_id", "text", named.alias("named"), may_hold_values.alias("other")).select(
        "*", F.when(F.col("named"), F.split("text", ANY_OR_NAME, -1)).when(F.col("other"), F.split("text", ANY, -1)).alias("between")
    )
    between = F.col("between")
    searched = searched.select(
        "doc_id", "text", "between",
        F.when(F.col("named"), _places(text, ANY_OR_NAME, between)).when(F.col("other"), _places(text, ANY, between)).alias("places"),
        F.when(F.col("named"), _persons(text)).alias("persons"),
    )
    # Texts that stay have a column of their own, so that they are neither read with the others nor shuffled.
    stays = F.col("places").isNull()
    searched = stored(searched.select(
        "doc_id", F.when(stays, text).alias("unchanged"), F.when(~stays, between).alias("between"),
        F.when(~stays, F.md5("text")).alias("text_key"), "places", "persons",
    ), "searched-texts")
    changing = searched.where("text_key IS NOT NULL")
    found = stored(changing.select("text_key", "places", "persons").dropDuplicates(["text_key"]), "places")
    persons = found.select("text_key", F.inline("persons")).groupBy("text_key", "value").agg(F.max("gender").alias("gender"))
    places = found.select("text_key", F.posexplode("places").alias("at", "x")).select("text_key", "at", "x.*")
    is_word = ~F.col("keyed") & F.col("value").rlike(f"^{NAME}$")
    kind = F.when(F.col("keyed"), "key").when(is_word, F.when(F.col("gender").isNotNull(), "name")).otherwise(_kind(F.col("value")))
    places = places.join(persons, ["text_key", "value"], "left").withColumn("kind", kind)
    places = stored(places.withColumn("core", _core(F.col("kind"), F.col("value"))), "values")
    chosen = assign_surrogates(places.where("kind IS NOT NULL").select("kind", "core"), key)

    cyrillic = F.col("value").rlike(r"^\p{IsCyrillic}")
    ending = (
        F.when(F.col("gender") == "f", F.when(cyrillic, "а").otherwise("a"))
        .when(F.col("gender") == "m", F.when(cyrillic, "в").otherwise("o"))
        .otherwise(F.right("value", F.lit(1)))
    )
    new = (
        F.when(F.col("kind") == "name", F.concat("surrogate", ending))
        .when(F.col("kind").isin("phone", "card", "social", "account"), _in_format_of(F.col("value"), F.col("core"), F.col("surrogate")))
        .otherwise(F.col("surrogate"))
    )
    # Capitalised words that are no names stand for themselves.
    woven_in = places.join(chosen, ["kind", "core"], "left").groupBy("text_key").agg(
        F.array_sort(F.collect_list(F.struct("at", F.coalesce(new, "value").alias("new")))).alias("new"),
        F.count("surrogate").cast("int").alias("n_replaced"),
    )
    rows = changing.select("doc_id", "between", "text_key").join(woven_in, "text_key")
    woven = F.zip_with("between", "new", lambda part, x: F.concat(part, F.coalesce(x["new"], F.lit(""))))
    changed = rows.select("doc_id", F.array_join(woven, "").alias("text"), "n_replaced")
    unchanged = searched.where("text_key IS NULL").select("doc_id", F.col("unchanged").alias("text"), F.lit(0).alias("n_replaced"))
    return unchanged.unionByName(changed)
