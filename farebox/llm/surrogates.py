"""Personal data replaced by keyed surrogates of the same type and form.

Mentions of e-mail addresses, phone numbers, network addresses, card numbers,
secret tokens and titled names are found by one pattern.  What they name (an
entity) gets one surrogate, derived from a secret key, wherever and however it
is written; the surrogate is then written the way the mention was.  Before
any text changes, the surrogates of all entities are checked against each other
and against the entities themselves, and drawn anew where they collide, so
different entities stay different.

A person named with a title is known in the whole text: the name without the
title, the surname and the given name alone change with it.

Phone numbers are known by a country code, the grouping 3-3-4, or a leading 0
together with separators or a word for phone.  Other numbers, such as Spanish
ones without country code, order numbers and ISBNs, stay.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import free_name, save_step

#: Titles that announce a name, by gender and script.
TITLES = {
    ("m", "latin"): ["Mr", "Herr", "Herrn", "Monsieur", "Señor"],
    ("f", "latin"): ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora"],
    ("n", "latin"): ["Dr", "Prof", "Professor", "Doctor", "Doktor", "Docteur"],
    ("m", "cyrillic"): ["Господин", "Господина"],
    ("f", "cyrillic"): ["Госпожа", "Госпожу", "Госпожи"],
}
GIVEN_NAMES = {
    ("m", "latin"): ["Adrian", "Bruno", "Conrad", "Edgar", "Felix", "Hugo", "Leon", "Martin", "Oscar", "Victor"],
    ("f", "latin"): ["Alice", "Bella", "Clara", "Edith", "Flora", "Helena", "Laura", "Marta", "Olivia", "Vera"],
    ("n", "latin"): ["Alex", "Andrea", "Chris", "Dominique", "Jona", "Kim", "Maxime", "Robin", "Sascha", "Toni"],
    ("m", "cyrillic"): ["Антон", "Борис", "Виктор", "Егор", "Иван", "Лев", "Максим", "Олег", "Павел", "Юрий"],
    ("f", "cyrillic"): ["Анна", "Вера", "Галина", "Дарья", "Елена", "Ирина", "Лидия", "Мария", "Нина", "Ольга"],
}
#: Surnames are put together from these, with the ending that suits gender and script.
SYLLABLES = {
    "latin": ["bal", "cor", "dan", "fel", "gar", "hol", "kar", "lam", "mer", "nor", "par", "ral", "sel", "tor", "ven", "wal"],
    "cyrillic": ["бал", "вор", "гар", "дан", "жар", "зал", "кор", "лам", "мер", "нор", "пал", "рам", "сел", "тор", "фед", "хол"],
}
ENDINGS = {("m", "latin"): "er", ("f", "latin"): "er", ("n", "latin"): "er", ("m", "cyrillic"): "ов", ("f", "cyrillic"): "ова"}

TITLE = "(?=[{}])(?:{})".format("".join(sorted({t[0] for titles in TITLES.values() for t in titles})),
                                "|".join(sorted((t for titles in TITLES.values() for t in titles), key=len, reverse=True)))
#: A name, with the parts that hyphens and apostrophes join, and the initials that may stand before it.
NAME = r"\p{Lu}(?:\p{L}|['’-]\p{L})++"
INITIALS = r"(?:\p{Lu}\. ?){0,3}+"
TITLES_BEFORE = rf"{TITLE}(?:\.? {TITLE}(?!\p{{L}}))*+\.? "
#: Country codes of phone numbers, but for 1.
COUNTRY = (r"(?:7|2[07]|2[1-689]\d|3[0-469]|3[578]\d|4[013-9]|42\d|5[1-8]|5[09]\d|6[0-6]|6[7-9]\d|8[1246]|8[03578]\d"
           r"|9[0-58]|9[679]\d)")
#: A digit of a phone number with what may part it from the one before.
NEXT = r"(?:(?: ?[(/–-] ?|\)[ -]?|[ .\u00a0\u202f])?\d)"
ALONE = r"(?<![\p{L}\d.,:/+-])"
#: Numbers with a country code; where a country has one length, digits after it are not taken in.
ABROAD = (rf"(?:(?<![\d+])\+|{ALONE}00)(?:(?:33|34)(?: ?\(0\))?{NEXT}{{9}}(?!\d)|44(?: ?\(0\))?{NEXT}{{10}}(?!\d)"
          rf"|1{NEXT}{{10}}(?!\d)|{COUNTRY}{NEXT}{{7,14}}(?!\d))")
#: Numbers with a leading 0, in pairs or in any grouping, but no dates; without separators only after a word for phone.
PHONE_WORD = r"(?<=(?:[Tt]el|[Tt]él|[Pp]hone|[Ff]on|[Mm]obile?|[Ff]ax|[Cc]all|[Hh]andy)[^\d\n]{0,12})"
DATE = r"\d\d[./-]\d\d[./-](?:\d{4}|\d\d(?![./-]?\d))"
AT_HOME = (rf"{ALONE}(?=\(?0[1-9])(?!{DATE})(?:{PHONE_WORD}|(?=\(?0\d{{1,5}}[ ./()\u00a0\u202f–-]))"
           rf"(?:0[1-9](?:[ .\u00a0\u202f-]?\d\d){{4}}(?![\p{{L}}\d])"
           rf"|\(?0[1-9]{NEXT}{{7,10}}(?![\p{{L}}\d]))")
#: One pattern for each kind of mention, in the order in which they are tried.
KINDS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "address": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\d|\.\d)",
    "address6": r"(?<![\w:.])(?=[0-9A-Fa-f]{1,4}:)(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
                r"|(?=[0-9A-Fa-f:]*\d)(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![\w:])",
    "phone": r"(?:\+\d{1,3}[ .-]?)?+\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d)"
             r"|(?<![\d.-])(?:\+\d{1,3}[ .-]?)?\d{3}[ .-]\d{3}[ .-]\d{4}(?![\d-])"
             rf"|{ABROAD}|{AT_HOME}",
    "secret": r"(?<![A-Za-z0-9])(?=[a-fA-F]*+\d)[a-fA-F0-9]{32,}+(?![A-Za-z0-9])",
    "key": r"(?<![A-Za-z0-9])(?:AKIA[0-9A-Z]{16}|gh[opsur]_[A-Za-z0-9]{36,}+|sk-[A-Za-z0-9_-]{20,}+|xox[abprs]-[A-Za-z0-9-]{10,}+)"
           r"(?![A-Za-z0-9])",
    "card": r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)",
    "name": rf"(?<!\p{{L}}){TITLES_BEFORE}{INITIALS}{NAME}(?: {NAME})?+",
}
MENTION = "|".join(f"(?:{p})" for p in KINDS.values())
#: Quickly tells texts that can't hold a mention.
SIGN = r"[@\d]|" + TITLE + r"\.? \p{Lu}"
LETTERS = "abcdefghijklmnopqrstuvwxyz"
#: Drawings before an entity gets a surrogate that only its type and a digest make up.
DRAWINGS = 8


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _number(digest: Column, at: int, below: int) -> Column:
    """A number from 0 to ``below - 1`` out of six hexadecimal digits of ``digest``."""
    return (F.conv(F.substring(digest, at, 6), 16, 10).cast("long") % below).cast("int")


def _digit_stream(digest: Column) -> Column:
    return F.concat(*[F.lpad(F.conv(F.substring(digest, at, 14), 16, 10), 17, "0") for at in (1, 15, 29, 43)])


def _of_shape(text: Column, digest: Column, letters: str = LETTERS) -> Column:
    """Another text with letters where ``text`` has letters and digits where it has digits."""
    def char(old: Column, i: Column) -> Column:
        value = F.conv(F.substring(digest, F.pmod(i * 2 + 2, F.lit(62)) + 1, F.lit(2)), 16, 10).cast("int") + i + 1
        return (F.when(old.rlike(r"\p{L}"), F.substring(F.lit(letters), value % len(letters) + 1, F.lit(1)))
                .when(old.rlike(r"\d"), (value % 10).cast("string")).otherwise(old))

    return F.when(F.length(text) > 0, F.array_join(F.transform(F.split(text, ""), char), "")).otherwise("")


def _luhn_sum(digits: Column) -> Column:
    """Sum modulo 10 that is 0 for a valid card number."""
    back = F.split(F.reverse(digits), "")
    return F.aggregate(F.transform(back, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0))), F.lit(0), lambda s, x: s + x) % 10


def _with_digits(mention: Column, digits: Column) -> Column:
    """``mention`` with its digits replaced in order, everything between them kept."""
    return F.array_join(F.zip_with(F.split(mention, r"\d"), F.split(digits, ""),
                                   lambda gap, d: F.concat(gap, F.coalesce(d, F.lit("")))), "")


def _pick(of: dict, gender: Column, script: Column, digest: Column, at: int) -> Column:
    return F.coalesce(*[F.when((gender == g) & (script == s), F.element_at(
        F.array(*map(F.lit, names)), _number(digest, at, len(names)) + 1)) for (g, s), names in of.items()])


def _name_parts(mention: Column) -> tuple[Column, Column, Column]:
    """Titles, given name or initials (or nothing), and surname of a named person."""
    titles = F.regexp_extract(mention, f"^({TITLES_BEFORE})", 1)
    surname = F.regexp_extract(mention, f"({NAME})$", 1)
    given = F.substring(mention, F.length(titles) + 1, F.length(mention) - F.length(titles) - F.length(surname))
    return titles, F.trim(given), surname


def _entities(mentions: DataFrame) -> DataFrame:
    """Kind and identity of each mention; for names that of the surname, and in ``given`` that of the person.

    A person is a surname, gender, script and given name; without a given name ``given`` is null.
    """
    m = F.col("mention")
    # Bare digits are a phone number only after a word for phone, which stood before every such mention.
    told = F.concat(F.lit("Tel. "), m)
    kind = reduce(lambda rest, k: F.when(told.rlike(rf"^Tel\. (?:{KINDS[k]})$"), k).otherwise(rest), reversed(KINDS), F.lit("name"))
    title = F.regexp_extract(m, r"^(\p{L}+)", 1)
    who = [F.when(title.isin(titles), F.struct(F.lit(g).alias("gender"), F.lit(s).alias("script")))
           for (g, s), titles in TITLES.items()]
    marked = mentions.withColumn("kind", kind).withColumn("who", F.coalesce(*who))
    surname = F.lower(_name_parts(m)[2])
    surname = F.when(F.col("who.script") == "cyrillic", F.regexp_replace(surname, "а$", "")).otherwise(surname)
    # The same with and without country code and leading 0.
    subscriber = F.regexp_replace(F.regexp_replace(F.regexp_replace(m, r"\(0\)", ""), r"[^\d+]", ""),
                                  rf"^(?:(?:\+|00)(?:1|{COUNTRY}))?0?", "")
    first = F.lower(_name_parts(m)[1])
    person = F.when((F.col("kind") == "name") & (first != ""), F.concat_ws("|", surname, "who.gender", "who.script", first))
    return marked.withColumn("given", person).withColumn("entity", F.when(F.col("kind") == "phone", subscriber)
                             .when(F.col("kind") == "card", _digits(m)).when(F.col("kind") == "name", surname)
                             .otherwise(F.lower(m)))


def _draw(entities: DataFrame, key: str, drawing: int) -> DataFrame:
    """A candidate surrogate for every entity, fixed by the key, the entity and the number of the drawing."""
    e, digest, domain_digest = F.col("entity"), F.col("_digest"), F.col("_domain_digest")
    domain = F.substring_index(e, "@", -1)
    # Columns of their own, or a long entity would be hashed anew for each of its characters.
    entities = entities.withColumns({
        "_digest": F.sha2(F.concat_ws("|", F.lit(key), F.lit(drawing), "kind", e), 256),
        "_domain_digest": F.sha2(F.concat_ws("|", F.lit(key), F.lit("domain"), domain), 256)})
    ending = F.concat(F.lit("."), F.substring_index(domain, ".", -1))
    new_domain = F.concat(_of_shape(F.regexp_replace(domain, r"\.[^.]*$", ""), domain_digest), ending)
    more = F.lit("") if drawing < 2 else F.substring(digest, 1, drawing)  # short names run out of surrogates
    stream = _digit_stream(digest)
    body = F.concat(F.left(e, F.lit(1)), F.substring(stream, F.lit(1), F.length(e) - 2))
    check = (10 - _luhn_sum(F.concat(body, F.lit("0")))) % 10
    last = F.when(_luhn_sum(e) == 0, check).otherwise((check + 1 + _number(digest, 58, 9)) % 10)
    syllables = [F.when(e.rlike(r"\p{IsCyrillic}"), F.element_at(F.array(*map(F.lit, SYLLABLES["cyrillic"])), n + 1))
                 .otherwise(F.element_at(F.array(*map(F.lit, SYLLABLES["latin"])), n + 1))
                 for n in (_number(digest, 1 + 6 * i, 16) for i in range(3 + drawing // 2))]
    person = F.split(e, r"\|")
    given = F.concat(F.regexp_extract(e, r"^(.*\|)", 1), F.lower(_pick(
        GIVEN_NAMES, F.get(person, F.lit(1)), F.get(person, F.lit(2)), digest, 43)), *syllables[:drawing // 2])
    return entities.withColumn("surrogate", F.when(F.col("kind") == "given", given).when(
        F.col("kind") == "email", F.concat(
            _of_shape(F.substring_index(e, "@", 1), digest), more, F.lit("@"), new_domain))
        .when(F.col("kind") == "address6", _of_shape(e, digest, "abcdef"))
        .when(F.col("kind") == "key", F.concat(F.left(e, F.lit(4)), _of_shape(F.substring(e, F.lit(5), F.length(e)), digest)))
        .when(F.col("kind") == "address", F.concat_ws(".", *[_number(digest, at, 254) + 1 for at in (1, 7, 13, 19)]))
        .when(F.col("kind") == "phone", F.concat(
            F.translate(F.left(stream, F.lit(1)), "0", "7"), F.substring(stream, F.lit(2), F.length(e) - 1)))
        .when(F.col("kind") == "card", F.concat(body, last.cast("string")))
        .when(F.col("kind") == "secret", F.left(F.repeat(digest, F.ceil(F.length(e) / 64).cast("int")), F.length(e)))
        .otherwise(F.concat(*syllables))).drop("_digest", "_domain_digest")


def entity_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """One surrogate for each distinct (``kind``, ``entity``), none used twice or equal to an entity."""
    taken = entities.select("kind", F.col("entity").alias("surrogate"))
    settled, left = None, entities
    for drawing in range(DRAWINGS):
        free = _draw(left, key, drawing).join(taken, ["kind", "surrogate"], "left_anti")
        won = save_step(free.groupBy("kind", "surrogate").agg(F.min("entity").alias("entity"))
                        .select("kind", "entity", "surrogate"), "surrogates")
        settled = won if settled is None else settled.union(won)
        taken = taken.union(won.select("kind", "surrogate"))
        left = save_step(left.join(won, ["kind", "entity"], "left_anti"), "open-entities")
        if left.isEmpty():
            return settled
    return settled.union(left.select("kind", "entity", F.concat(
        "kind", F.lit("-"), F.sha2(F.concat_ws("|", F.lit(key), "kind", "entity"), 256))))


def _written(mentions: DataFrame) -> DataFrame:
    """``mention``, how its surrogate is ``written``, and ``known``: other forms of a person's name, old and new.

    The surrogate takes the mention's form: its separators, letter case, titles and initials.
    """
    m, s, who = F.col("mention"), F.col("surrogate"), F.col("who")
    upper = (F.upper(m) == m) & (F.lower(m) != m)
    digits = _digits(m)
    country = F.left(digits, F.greatest(F.length(digits) - F.length(s), F.lit(0)))
    ending = F.coalesce(*[F.when((who["gender"] == g) & (who["script"] == t), e) for (g, t), e in ENDINGS.items()])
    titles, old_given, old_surname = _name_parts(m)
    given = F.initcap(F.substring_index("new_given", "|", -1))
    given = F.when(old_given.rlike(r"\.$"), F.concat(F.left(given, F.lit(1)), F.lit("."))).otherwise(given)
    surname = F.initcap(F.concat(s, ending))
    name = F.concat(titles, F.coalesce(F.concat(given, F.lit(" ")), F.lit("")), surname)
    plain = F.col("kind").isin("phone", "card") & s.rlike(r"^\d+$")
    form = lambda old, new: F.struct(old.alias("old"), new.alias("new"))
    alone = F.when(~old_given.rlike(r"\.$|^$"), F.array(
        form(F.concat(old_given, F.lit(" "), old_surname), F.concat(given, F.lit(" "), surname)), form(old_given, given)))
    none = F.array().cast("array<struct<old:string,new:string>>")
    return mentions.select(
        "mention", F.when(plain, _with_digits(m, F.concat(country, s))).when(F.col("kind") == "name", name)
        .when(upper, F.upper(s)).otherwise(s).alias("written"),
        F.when(F.col("kind") == "name", F.concat(F.coalesce(alone, none), F.array(form(old_surname, surname))))
        .otherwise(none).alias("known"))


def _longest_first(a: Column, b: Column) -> Column:
    """Order of name forms: the longest first, so that a whole name is found before its parts."""
    order = lambda k: F.struct(-F.length(k["old"]), k["old"], k["new"])
    return F.when(order(a) < order(b), -1).when(order(a) > order(b), 1).otherwise(0)


def _without_names(text: Column, known: Column) -> Column:
    """``text`` with every old form of a known name replaced by its new one, all in one pass."""
    pattern = F.concat(F.lit(r"(?<![\p{L}])(?:"), F.array_join(F.transform(known, lambda k: k["old"]), "|"), F.lit(r")(?!\p{L})"))
    new = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)),
                      lambda old: F.get(F.filter(known, lambda k: k["old"] == old), F.lit(0))["new"])
    return F.when(F.size(known) == 0, text).otherwise(F.array_join(F.zip_with(
        F.split(text, pattern, F.lit(-1)), new, lambda gap, n: F.concat(gap, F.coalesce(n, F.lit("")))), ""))


def replace_personal_data(docs: DataFrame, text_col: str, key: str) -> DataFrame:
    """``docs`` with every detected mention in ``text_col`` replaced by its surrogate.

    The same ``key`` gives the same surrogates.  Texts without a mention, null
    and empty ones stay as they are, and so do all other columns, repeated
    rows and the row count; an empty table gives an empty result.

    Only texts with mentions are joined to surrogates, by their list of
    mentions: it holds all that the new text depends on, so copies share one
    row there.
    """
    mentions, written, names = (free_name(docs, name) for name in ("_mentions", "_written", "_names"))
    none = F.array().cast("array<string>")
    found = docs.withColumn(mentions, F.when(F.col(text_col).rlike(SIGN), F.regexp_extract_all(
        text_col, F.lit(MENTION), F.lit(0))).otherwise(none))
    lists = save_step(found.where(F.size(mentions) > 0).select(F.col(mentions).alias("mentions")).distinct(), "mentions")
    known = _entities(lists.select(F.explode("mentions").alias("mention")).distinct())
    people = known.where("given is not null").select(F.lit("given").alias("kind"), F.col("given").alias("entity"))
    entities = save_step(known.select("kind", "entity").union(people).distinct(), "entities")
    surrogates = entity_surrogates(entities, key)
    new_given = surrogates.where("kind = 'given'").select(F.col("entity").alias("given"), F.col("surrogate").alias("new_given"))
    forms = known.join(surrogates, ["kind", "entity"]).join(new_given, "given", "left")
    forms = _written(forms)
    texts = (lists.select("mentions", F.posexplode("mentions").alias("place", "mention")).join(forms, "mention")
             .groupBy("mentions").agg(F.array_sort(F.collect_list(F.struct("place", "written", "known"))).alias("w"))
             .select(F.col("mentions").alias(mentions), F.col("w.written").alias(written), F.array_sort(
                 F.array_distinct(F.flatten("w.known")), _longest_first).alias(names)))
    new = F.array_join(F.zip_with(F.split(text_col, MENTION, -1), F.col(written), lambda gap, w: F.concat(
        _without_names(gap, F.col(names)), F.coalesce(w, F.lit("")))), "")
    changed = found.where(F.size(mentions) > 0).join(texts, mentions).withColumn(text_col, new)
    clean = found.where(F.size(mentions) == 0)
    return clean.select(*docs.columns).union(changed.select(*docs.columns))
