"""Surrogates for personal data: every detected entity gets a keyed replacement of its own kind and format."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsframe.llm.tables import stored

FEMALE_TITLES = ("Mrs.", "Mrs", "Ms.", "Ms", "Miss", "Frau", "Señora", "Señorita", "Sra.", "Madame", "Madam", "Mme",
                 "Mademoiselle", "Mlle", "Srta.", "Г-жа")
MALE_TITLES = ("Mr.", "Mr", "Herr", "Herrn", "Señor", "Sr.", "Monsieur", "Mister", "Sir", "Г-н")
#: Titles and phrases before a name that leave the gender open.
OPEN_TITLES = ("Dr.", "Dr", "Doctor", "Prof.", "Prof", "Professor", "Доктор", "Профессор", "My name is", "my name is",
               "Ich heiße", "ich heiße", "Je m'appelle", "je m'appelle", "Me llamo", "me llamo", "Меня зовут", "меня зовут")
#: Given names by gender and script.
GIVEN = {
    ("f", "latin"): ("Alma", "Clara", "Edith", "Flora", "Greta", "Helen", "Irene", "Julia", "Laura", "Marta", "Nadia",
                     "Olivia", "Paula", "Rosa", "Stella", "Vera"),
    ("m", "latin"): ("Adam", "Bruno", "Carl", "David", "Edgar", "Felix", "Georg", "Hugo", "Ivan", "Jonas", "Leon",
                     "Martin", "Oscar", "Paul", "Robert", "Victor"),
    ("f", "cyrillic"): ("Алла", "Вера", "Галина", "Дарья", "Елена", "Зоя", "Инна", "Лидия", "Марина", "Нина", "Ольга",
                        "Полина", "Раиса", "Софья", "Тамара", "Юлия"),
    ("m", "cyrillic"): ("Антон", "Борис", "Вадим", "Глеб", "Денис", "Егор", "Иван", "Кирилл", "Лев", "Максим", "Олег",
                        "Павел", "Роман", "Степан", "Тимур", "Юрий"),
}
#: Syllables that family names are put together from.
SYLLABLES = {
    "latin": ("ba", "den", "fi", "gor", "hal", "ke", "lun", "mar", "nor", "pel", "ri", "sol", "tam", "ver", "win", "zo"),
    "cyrillic": ("ба", "ден", "фи", "гор", "хал", "ке", "лун", "мар", "нор", "пел", "ри", "сол", "там", "вер", "вин", "зо"),
}

# Given names for people of unknown gender.
GIVEN |= {("n", s): GIVEN["f", s][:8] + GIVEN["m", s][:8] for s in ("latin", "cyrillic")}


def _any_of(titles: tuple[str, ...]) -> str:
    return "(?:" + "|".join(t.replace(".", r"\.") for t in titles) + ")"


#: One title or several, as in ``Frau Dr. Weber``, with the blank before the name.
_TITLED = rf"(?:{_any_of((*FEMALE_TITLES, *MALE_TITLES, *OPEN_TITLES))} )+"
#: What each kind of entity looks like; the first kind that matches at a place counts.
PATTERNS = {
    "email": r"[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "secret": r"""(?<=(?i:token|secret|passw(?:or)?d|api[_-]?key)["']{0,1}[ ]{0,2}[=:][ ]{0,2}["']{0,1})[A-Za-z0-9+/_-]{8,}""",
    "ip": r"(?<![0-9.])(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?![0-9]|\.[0-9])",
    "phone": r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)[ .-]?)?[0-9]{2,4}(?:[ .-]?[0-9]{2,4}){1,4}(?![0-9])"
             r"|(?<![0-9])(?:\([0-9]{3}\) ?|[0-9]{3}-)[0-9]{3}-[0-9]{4}(?![0-9])",
    "card": r"(?<![0-9])[0-9]{4}[ -]?[0-9]{4}[ -]?[0-9]{4}[ -]?[0-9]{1,7}(?![0-9])",
    "name": rf"(?<!\p{{L}}){_TITLED}\p{{Lu}}\p{{L}}+(?: \p{{Lu}}\p{{L}}+)?",
}
#: Texts without any of these hold no entity.
HINT = rf"[0-9@=:]|{_TITLED}\p{{Lu}}"
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, which keeps plans with many uses of it small."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _kind(found: Column) -> Column:
    """The kind of a matched string."""
    return (F.when(found.contains("@"), "email").when(found.rlike(rf"^{_TITLED}"), "name")
            .when(found.rlike(r"^[0-9]{1,3}(?:\.[0-9]{1,3}){3}$"), "ip")
            .when(found.rlike(r"^[+(]|^[0-9]{3}-[0-9]{3}-[0-9]{4}$"), "phone")
            .when(found.rlike(r"^[0-9]{4}[0-9 -]{9,}$"), "card").otherwise("secret"))


def _words(found: Column) -> Column:
    """Gender and name of a person: ``f Anna Smith`` for ``Mrs. Anna Smith``, ``n Anna Smith`` for ``Dr. Anna Smith``."""
    def has(titles: tuple[str, ...]) -> Column:
        return found.rlike(rf"^(?:{_any_of(OPEN_TITLES)} )*{_any_of(titles)} ")

    return F.concat(F.when(has(FEMALE_TITLES), "f ").when(has(MALE_TITLES), "m ").otherwise("n "), _name(found))


def _name(found: Column) -> Column:
    """A person's name without titles."""
    return F.regexp_replace(found, rf"^{_TITLED}", "")


def entities(found: Column) -> Column:
    """Who or what a matched string stands for, as an array of (kind, id); spellings of one entity share its id.

    A name stands for a family and, with a given name, also for a person.
    """
    kind, digits = _kind(found), F.regexp_replace(found, "[^0-9]", "")

    def one(k: Column, v: Column) -> Column:
        return F.struct(k.alias("kind"), v.alias("id"))

    family = one(F.lit("family"), F.substring_index(found, " ", -1))
    return (F.when((kind == "name") & (F.size(F.split(_words(found), " ")) > 2),
                   F.array(family, one(F.lit("person"), _words(found))))
            .when(kind == "name", F.array(family))
            .otherwise(F.array(one(kind, F.when(kind.isin("phone", "card"), digits).when(kind == "email", F.lower(found))
                                   .otherwise(found)))))


def _nibble(digest: Column, i: Column | int) -> Column:
    return F.conv(F.substr(digest, F.lit(1) + i, F.lit(1)), 16, 10).cast("int")


def _styled(text: Column, digest: Column) -> Column:
    """Other letters and digits in the places of the text's own; lower-case hexadecimal text stays such."""
    hexadecimal = text.rlike("^[0-9a-f]+$")

    def char(c: Column, i: Column) -> Column:
        drawn = F.substr(digest, i % 64 + 1, F.lit(1))
        letter = F.translate(drawn, "0123456789abcdef", "bcdfghjklmnprstv")
        return (F.when(hexadecimal, drawn).when(c.rlike("[0-9]"), F.translate(drawn, "abcdef", "234567"))
                .when(c.rlike("[a-z]"), letter).when(c.rlike("[A-Z]"), F.upper(letter)).otherwise(c))

    return F.array_join(F.transform(F.split(text, ""), char), "")


def draw(kind: Column, entity: Column, attempt: Column, key: str) -> Column:
    """The surrogate of an entity, from a keyed hash; another attempt gives another one."""
    digest = F.sha2(F.concat_ws("\u001f", F.lit(key), kind, entity, attempt.cast("string")).cast("binary"), 256)
    return let(F.struct(kind.alias("kind"), entity.alias("id"), attempt.alias("attempt"), digest.alias("digest")),
               lambda e: _drawn(e.kind, e.id, e.attempt, e.digest))


def _drawn(kind: Column, entity: Column, attempt: Column, digest: Column) -> Column:
    script = F.when(entity.rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")

    def table(names: tuple[str, ...]) -> Column:
        return F.array(*map(F.lit, names))

    syllables = F.when(script == "latin", table(SYLLABLES["latin"])).otherwise(table(SYLLABLES["cyrillic"]))
    family = F.array_join(F.transform(F.sequence(F.lit(0), attempt + 3), lambda i: F.get(syllables, _nibble(digest, i))), "")
    names = F.coalesce(*[F.when((F.substr(entity, F.lit(1), F.lit(1)) == g) & (script == s), table(n))
                         for (g, s), n in GIVEN.items()])
    # After the first few attempts given names are doubled, so any number of people stay apart.
    given = F.array_join(F.transform(F.sequence(F.lit(0), F.floor(attempt / 4).cast("int")),
                                     lambda i: F.get(names, _nibble(digest, i))), "-")
    number = F.concat(F.substr(entity, F.lit(1), F.lit(1)), F.substr(
        F.translate(digest, "01abcdef", "23456789"), F.lit(1), F.length(entity) - 1))
    address = F.concat_ws(".", *[(F.conv(F.substr(digest, F.lit(2 * k + 1), F.lit(2)), 16, 10).cast("int") % 223 + 1)
                                 .cast("string") for k in range(4)])
    ending = F.regexp_extract(entity, r"\.(com|org|net)$", 1)
    email = F.concat(_styled(F.substring_index(entity, "@", 1), digest), F.lit("@mail"),
                     _nibble(digest, 60).cast("string"), F.lit(".example."), F.when(ending == "", "com").otherwise(ending))
    return (F.when(kind == "email", email).when(kind.isin("phone", "card"), number).when(kind == "ip", address)
            .when(kind == "family", F.initcap(family)).when(kind == "person", given).otherwise(_styled(entity, digest)))


def _replacement(found: Column, attempts: Column, key: str) -> Column:
    """A matched string with its entities replaced, in its own format."""
    return let(F.struct(found.alias("found"), entities(found).alias("own"), _kind(found).alias("kind")),
               lambda m: _in_format(m.found, m.own, m.kind, attempts, key))


def _in_format(found: Column, own: Column, kind: Column, attempts: Column, key: str) -> Column:
    def drawn(e: Column) -> Column:
        return draw(e.kind, e.id, F.coalesce(F.try_element_at(
            attempts, F.concat(e.kind, F.lit(" "), e.id)), F.lit(0)), key)

    def digits(surrogate: Column) -> Column:
        gaps = F.split(found, "[0-9]", -1)
        return F.array_join(F.transform(gaps, lambda g, i: F.concat(g, F.substr(surrogate, i + 1, F.lit(1)))), "")

    # The draws of all entities, so that the expression for one stands in the plan only once.
    return let(F.transform(own, drawn), lambda s: (
        F.when(kind == "name", F.concat(F.regexp_extract(found, rf"^{_TITLED}", 0), F.array_join(F.reverse(s), " ")))
        .when(kind.isin("phone", "card"), digits(F.get(s, F.lit(0)))).otherwise(F.get(s, F.lit(0)))))


def _mentions(titled: Column) -> Column:
    """The pattern of all entities of a text in which these titled names occur: the names count without a title, too."""
    names = F.transform(titled, _name)
    names = F.concat(F.filter(names, lambda n: n.contains(" ")), F.transform(names, lambda n: F.substring_index(n, " ", -1)))
    return F.concat(F.lit(ANY + r"|(?<!\p{L})(?:"), F.array_join(F.array_distinct(names), "|"), F.lit(r")(?!\p{L})"))


def _with_title(found: Column, titled: Column, attempts: Column) -> Column:
    """A name with a title that tells the gender, if this text or another has one; other strings stay."""
    def whole(name: Column) -> Column:
        same = F.filter(titled, lambda t: (_name(t) == name) & ~_words(t).startswith("n "))
        gender = F.try_element_at(attempts, F.concat(F.lit("gender "), name))
        return F.coalesce(F.get(same, F.lit(0)), F.concat(F.when(gender == 1, "Mrs. ").when(gender == 2, "Mr. ").otherwise("Dr. "), name))

    known = F.exists(titled, lambda t: (_name(t) == _name(found)) | (F.substring_index(t, " ", -1) == found))
    return F.when(known & ~_words(found).rlike("^[fm] "), let(_name(found), whole)).otherwise(found)


def genders(own: DataFrame) -> DataFrame:
    """People whose title leaves the gender open in a document (``doc_id``) and who have another title elsewhere: their ``id`` there."""
    people = own.where("kind = 'person'").select("doc_id", "id", F.expr("substr(id, 3)").alias("name"))
    known = people.where("id not like 'n %'").groupBy("name").agg(F.min("id").alias("id"))
    return people.where("id like 'n %'").select("doc_id", "name").join(known, "name").select("doc_id", F.lit("person").alias("kind"), "id")


def redraws(found: DataFrame, key: str) -> DataFrame:
    """Entities (``kind``, ``id``) whose first surrogate is taken, with the ``attempt`` that gives a free one.

    A surrogate is taken when it is itself a real entity of its kind, or when an entity with a smaller id has it.
    People only need to differ from others of their family, whose surrogate is theirs alone.
    """
    rows = stored(found.select("kind", "id", F.lit(0).alias("attempt")).distinct(), "entities")
    while True:
        family = F.when(F.col("kind") == "person", F.substring_index("id", " ", -1)).otherwise("")
        drawn = rows.select("kind", "id", "attempt", family.alias("family"),
                            draw(F.col("kind"), F.col("id"), F.col("attempt"), key).alias("surrogate"))
        owners = drawn.groupBy("kind", "family", "surrogate").agg(F.min("id").alias("owner"), F.count("*").alias("n"))
        shared = owners.where("n > 1")
        real = rows.select("kind", F.col("id").alias("surrogate")).where("kind <> 'person'")
        taken = drawn.join(shared, ["kind", "family", "surrogate"]).where("id <> owner").select("kind", "id").union(
            drawn.join(real, ["kind", "surrogate"], "left_semi").select("kind", "id")).distinct()
        taken = stored(taken, "taken-surrogates")
        if taken.isEmpty():
            return rows.where("attempt > 0")
        rows = stored(rows.join(taken.withColumn("again", F.lit(1)), ["kind", "id"], "left").select(
            "kind", "id", (F.col("attempt") + F.coalesce("again", F.lit(0))).alias("attempt")), "entities")


def with_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """Replace personal data and secrets in ``text`` by surrogates of the same kind and format.

    Equal entities get equal surrogates in every document, different ones different surrogates, and none is a
    real entity of the table.  People named with a title are also found where the same text names them without.  Only holders of ``key`` can repeat the draw.  All columns and rows stay;
    ``n_entities`` (replaced strings in the text) is added and replaces a column of that name.  Null texts stay
    null, empty ones empty; an ``n_chars`` column is brought up to date.
    """
    own_names = {c: f"{c} of the input" for c in docs.columns if c in ("_attempts", "_found", "_titled", "_pattern")}
    docs = docs.withColumnsRenamed(own_names)
    found = F.when(F.col("text").rlike(HINT), F.regexp_extract_all("text", F.lit(ANY), F.lit(0))).otherwise(
        F.array().cast("array<string>"))
    own = docs.select("doc_id", F.explode(F.array_distinct(found)).alias("found"))
    own = stored(own.select("doc_id", F.explode(entities(F.col("found"))).alias("e")).select("doc_id", "e.*").distinct(),
                 "document-entities")
    known = stored(genders(own), "genders")
    facts = own.union(known).distinct().join(redraws(own, key), ["kind", "id"]).select(
        "doc_id", F.concat("kind", F.lit(" "), "id").alias("fact"), "attempt").union(known.select(
            "doc_id", F.expr("concat('gender ', substr(id, 3))"), F.when(F.col("id").startswith("f "), 1).otherwise(2)))
    again = stored(facts.groupBy("doc_id").agg(F.map_from_entries(F.collect_list(F.struct("fact", "attempt")))
                                               .alias("_attempts")), "redrawn")
    rows = docs.drop("n_entities").join(again, "doc_id", "left").withColumn("_found", found)
    rows = rows.withColumn("_titled", F.filter("_found", lambda m: _kind(m) == "name"))
    some = F.size("_titled") > 0
    rows = rows.withColumn("_pattern", F.when(some, _mentions(F.col("_titled"))).otherwise(ANY))
    rows = rows.withColumn("_found", F.when(some, F.regexp_extract_all("text", F.col("_pattern"), F.lit(0))).otherwise(F.col("_found")))
    attempts = F.coalesce("_attempts", F.create_map().cast("map<string,int>"))
    gaps = F.split("text", F.col("_pattern"), -1)

    def surrogate(m: Column) -> Column:
        """A titled form decides who is meant; the text keeps its own title, or none."""
        new = let(_with_title(m, F.col("_titled"), attempts), lambda t: _replacement(t, attempts, key))
        return F.concat(F.regexp_extract(m, rf"^{_TITLED}", 0), _name(new))

    plain = F.transform("_found", lambda m, i: F.concat(F.get(gaps, i), _replacement(m, attempts, key)))
    named = F.transform("_found", lambda m, i: F.concat(F.get(gaps, i), surrogate(m)))
    replaced = F.concat(F.array_join(F.when(some, named).otherwise(plain), ""), F.get(gaps, F.size("_found")))
    out = rows.withColumn("text", F.when(F.size("_found") > 0, replaced).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.size("_found") > 0, F.length("text").cast(docs.schema["n_chars"].dataType))
                             .otherwise(F.col("n_chars")))
    return out.select(*[F.col(f"`{c}`") for c in docs.columns if c != "n_entities"], F.size("_found").cast("long").alias("n_entities")
                      ).withColumnsRenamed({new: old for old, new in own_names.items()})
