"""Replacing personal data by surrogates that read alike.

Detected entities are e-mail addresses, access tokens, IP addresses, phone, card,
bank account and national id numbers, and names of people. An entity's surrogate depends on a
secret key, its kind and its value: digits become digits, vowels vowels and
capitals capitals of the same script, card and account numbers stay valid ones, a given
name stays one of its gender and script. The same entity gets the same surrogate
everywhere, also a surname that follows a title in one place and a given name in another. Surrogates of
different entities, and of no entity and a real one, are checked for collisions
over the whole corpus and drawn again until all are distinct. Only DataFrame
expressions are used.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.storage import shuffle_partitions, stored

#: Given names by script and gender. A surrogate is another name of the same list.
GIVEN_NAMES = {
    "latin, female":
        "Mary Anna Emma Julia Sarah Laura Marie Claire Sophie Camille Katharina Ursula Petra Carmen Lucia Elena Patricia Jennifer "
        "Linda Elizabeth Barbara Susan Jessica Karen Lisa Nancy Betty Sandra Margaret Ashley Kimberly Emily Donna Michelle Carol "
        "Amanda Melissa Deborah Stephanie Rebecca Sharon Cynthia Kathleen Amy Angela Shirley Brenda Pamela Nicole Samantha Katherine "
        "Catherine Christine Debra Rachel Carolyn Janet Maria Heather Diane Ruth Julie Olivia Joyce Kelly Lauren Christina Joan Evelyn "
        "Judith Hannah Cheryl Megan Martha Jacqueline Frances Gloria Ann Anne Teresa Kathryn Sara Janice Alice Doris Abigail Judy "
        "Denise Marilyn Amber Danielle Theresa Diana Brittany Natalie Isabella Amelia Harper Ella Lucy Helen Jane Eleanor Nora Zoe "
        "Chloe Ellen Fiona Gemma Holly Louise Monika Sabine Susanne Claudia Birgit Heike Ingrid Renate Helga Gisela Anja Katja Silke "
        "Ulrike Martina Nadine Johanna Lena Lea Greta Isabelle Nathalie Sylvie Monique Françoise Hélène Émilie Céline Aurélie Chantal "
        "Valérie Brigitte Amélie Juliette Manon Ana Isabel Dolores Pilar Rosa Cristina Marta Beatriz Mercedes Raquel Silvia Lucía "
        "María Sofía Inés Giulia Francesca Chiara Paola Valentina Alessandra Elisa Federica Ingeborg Astrid Karin Kristina Sofia "
        "Linnea Agnieszka Małgorzata Joanna Ewa Magdalena Zofia Fatima Aisha Priya Anjali",
    "latin, male":
        "John James Peter Thomas David Michael Pierre Jacques Antoine Henri Hans Klaus Stefan Carlos Javier Miguel Robert William "
        "Richard Joseph Charles Christopher Daniel Matthew Anthony Mark Donald Steven Andrew Paul Joshua Kenneth Kevin Brian George "
        "Timothy Ronald Jason Edward Jeffrey Ryan Jacob Gary Nicholas Eric Jonathan Stephen Larry Justin Scott Brandon Benjamin Samuel "
        "Gregory Alexander Patrick Frank Raymond Jack Dennis Jerry Tyler Aaron Jose Adam Nathan Henry Zachary Douglas Kyle Noah Ethan "
        "Jeremy Walter Christian Keith Roger Terry Sean Gerald Carl Harold Dylan Arthur Lawrence Jesse Bryan Bruce Gabriel Joe Logan "
        "Albert Willie Alan Juan Wayne Elijah Randy Roy Vincent Ralph Eugene Russell Bobby Philip Louis Oliver Harry Simon Martin Ian "
        "Neil Graham Stuart Colin Hugh Leo Luke Oscar Tom Tim Jim Mike Steve Bob Dave Dan Ben Sam Chris Matt Nick Greg Jeff Tony "
        "Wolfgang Jürgen Uwe Bernd Andreas Matthias Markus Tobias Sebastian Florian Dieter Günter Helmut Manfred Werner Heinz Karl "
        "Friedrich Johann Lukas Jonas Felix Maximilian François Philippe Nicolas Laurent Olivier Guillaume Julien Étienne Gérard André "
        "René Mathieu Luc Marcel José Antonio Manuel Francisco Luis Jesús Pedro Alejandro Diego Fernando Rafael Sergio Pablo Jorge "
        "Alberto Álvaro Enrique Ramón Marco Giuseppe Giovanni Luca Matteo Alessandro Lorenzo Francesco Paolo Roberto Lars Erik Anders "
        "Sven Nils Olaf Piotr Krzysztof Andrzej Tomasz Jan Mohammed Muhammad Ahmed Ali Omar Hassan Raj Arjun Sanjay",
    "cyrillic, female":
        "Анна Мария Елена Ольга Наталья Татьяна Ирина Светлана Екатерина Анастасия Людмила Галина Юлия Надежда Валентина Марина Дарья "
        "Ксения Виктория Полина Софья Нина Лариса Тамара Оксана Евгения Александра Алина",
    "cyrillic, male":
        "Иван Сергей Алексей Дмитрий Андрей Николай Михаил Владимир Александр Павел Пётр Юрий Виктор Олег Игорь Максим Евгений "
        "Константин Антон Денис Роман Виталий Борис Григорий Василий Анатолий Артём Кирилл Илья Георгий",
    "greek, female":
        "Μαρία Ελένη Κατερίνα Σοφία Άννα Ιωάννα Αικατερίνη Βασιλική Γεωργία Ευαγγελία Δήμητρα Χριστίνα Αγγελική Παναγιώτα Κωνσταντίνα "
        "Ειρήνη",
    "greek, male":
        "Γιώργος Νίκος Δημήτρης Κώστας Γιάννης Παναγιώτης Γεώργιος Ιωάννης Δημήτριος Νικόλαος Κωνσταντίνος Βασίλης Χρήστος Αθανάσιος "
        "Μιχάλης Ευάγγελος Σπύρος Ανδρέας Αλέξανδρος",
}
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Señor Señora"

#: A character is replaced by one of its own row; others stay.
ALPHABETS = [
    "0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "äëïöüáéíóúàèìòùâêîôû",
    "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ", "αεηιουω", "βγδζθκλμνξπρστφχψ", "ΑΕΗΙΟΥΩ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ",
]
HEX = "0123456789abcdef"

_BYTE = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_SURNAME = r"(?:(?:van|von|de|da|di|del|della|der|den|du|la|le|ten|ter) ){0,3}(?:Mc|Mac|[OD]['’])?\p{Lu}\p{Ll}+(?:-\p{Lu}\p{Ll}+)?"


def _any_of(words: list[str]) -> str:
    """A pattern for any of the words, sorted by first letter so that most places are left at once."""
    tails: dict[str, list[str]] = {}
    for word in words:
        tails.setdefault(word[0], []).append(word[1:])
    return "(?:" + "|".join(f"{first}(?:{'|'.join(rest)})" for first, rest in tails.items()) + ")"


_GIVEN = _any_of(" ".join(GIVEN_NAMES.values()).split())
#: Countries by the length of their account numbers (IBAN).
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU",
    31: "MT SC", 32: "LC", 33: "RU",
}
_IBAN = "|".join(rf"(?:{'|'.join(c.split())})\d\d(?: ?[A-Z0-9]){{{n - 4}}}" for n, c in IBAN_LENGTHS.items())
_GROUP = "[0-9A-Fa-f]{1,4}"
#: With a country code; ten digits in American groups; nine or more after a leading zero, dates excepted.
_PHONES = [
    r"\+\d{1,3}[ -]?(?:\(\d{1,4}\)[ -]?)?\d{2,4}(?:[ -]?\d{2,4}){1,3}(?!\d)",
    r"(?<![\p{L}\d+])(?<!\d[.,-])(?:1[ .-])?(?:\([2-9]\d\d\)[ -]?[2-9]\d\d[ .-]|[2-9]\d\d-[2-9]\d\d-|[2-9]\d\d\.[2-9]\d\d\.|[2-9]\d\d [2-9]\d\d )\d{4}(?!\d|[.,-]\d)",
    r"(?<![\p{L}\d+])(?<!\d[.,:/-])(?!\d\d[-./ ]\d\d[-./ ]\d{4}(?!\d))(?=(?:[ /().-]{0,2}\d){9})(?:\(0[1-9]\d{0,3}\)[ -]?|0[1-9]\d{0,3}[ /.-])\d{2,8}(?:[ .-]\d{2,8}){0,4}(?!\d|[.,:]\d)",
]
#: An address starts a run of its characters, after marks such as bullets; a long word is thus read once.
_ADDRESS_START = r"(?:(?<![\p{L}\d._%+-])|(?<=[._%+-])(?<=(?<![\p{L}\d._%+-])[._%+-]{1,40}))"
PATTERNS = {
    "email": _ADDRESS_START + r"[\p{L}\d][\p{L}\d._%+-]*+@[\p{L}\d-]++(?:\.[\p{L}\d-]++)+",
    "token": r"(?<![\p{L}\d])[0-9a-f]{32,}+(?![\p{L}\d])",
    "ip": rf"(?<![\d.]){_BYTE}(?:\.{_BYTE}){{3}}(?![\d]|\.\d)",
    "ip6": rf"(?<![\p{{L}}\d.])(?=[23Ff][0-9A-Fa-f]{{3}}:)(?=[A-Fa-f:]*\d)(?:{_GROUP}(?::{_GROUP}){{7}}|{_GROUP}(?::{_GROUP}){{0,5}}::(?:{_GROUP}(?::{_GROUP}){{0,5}})?)(?![\p{{L}}\d]|:[0-9A-Fa-f])",
    "iban": rf"(?<![\p{{L}}\d])(?=[A-Z]{{2}}\d\d)(?:{_IBAN})(?![\p{{L}}\d])",
    "national_id": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "phone": "|".join(_PHONES),
    "card": r"(?<!\d)(?:\d{13,19}|[2-6]\d{3}(?:[ -]\d{4}){3}|3\d{3}[ -]\d{6}[ -]\d{4,5})(?!\d)",
    "name": rf"(?<!\p{{L}})(?=\p{{Lu}})(?:{_GIVEN}|(?:{'|'.join(TITLES.split())})\.?(?: {_GIVEN})?)(?: {_GIVEN})?(?: \p{{Lu}}\.)? {_SURNAME}",
}
EVERY = "|".join(f"(?:{p})" for p in PATTERNS.values())
#: A quick test that spares most texts the patterns above.
HINT = rf"[0-9@]|(?<!\p{{L}})(?=\p{{Lu}})(?:{_GIVEN}|{'|'.join(TITLES.split())})\.? \p{{L}}"
#: Draws before a surrogate may be longer than its entity, and at most.
SAME_LENGTH, DRAWS = 4, 40


def _given_names(key: str) -> dict[str, str]:
    """Each given name's surrogate: its list is turned by a secret number of places."""
    out = {}
    for kind, names in GIVEN_NAMES.items():
        names = names.split()
        turn = 1 + int(hashlib.sha256(f"{key}|{kind}".encode()).hexdigest(), 16) % (len(names) - 1)
        out |= {name: names[(i + turn) % len(names)] for i, name in enumerate(names)}
    return out


def _kind(hit: Column) -> Column:
    return F.coalesce(*[F.when(hit.rlike(rf"^(?:{p})$"), F.lit(k)) for k, p in PATTERNS.items()])


def _like(value: Column, digest: Column, alphabets: list[str]) -> Column:
    """`value` with each character replaced by one of its alphabet, chosen by `digest` (256 hexadecimal digits)."""

    def one(i: Column) -> Column:
        c = F.substring(value, i, F.lit(1))
        r = F.conv(F.substring(digest, (i % 128) * 2 + 1, F.lit(2)), 16, 10).cast("int")
        choices = [F.when(F.instr(F.lit(a), c) > 0, F.substring(F.lit(a), r % len(a) + 1, F.lit(1))) for a in alphabets]
        return F.coalesce(*choices, c)

    return F.when(F.length(value) > 0, F.array_join(F.transform(F.sequence(F.lit(1), F.length(value)), one), "")).otherwise("")


def _with_check_digit(digits: Column) -> Column:
    """Card numbers end with the digit that makes their Luhn sum a multiple of ten."""
    n = F.length(digits)

    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, n - i, F.lit(1)).cast("int") * F.when(i % 2 == 1, 2).otherwise(1)
        return total + F.when(d > 9, d - 9).otherwise(d)

    total = F.aggregate(F.sequence(F.lit(1), n - 1), F.lit(0), add)
    return F.concat(F.substring(digits, F.lit(1), n - 1), ((10 - total % 10) % 10).cast("string"))


def _mod_97(account: Column) -> Column:
    """The remainder of an account number's digits, where letters count from 10 and its first four characters go last."""
    turned = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))

    def add(rest: Column, i: Column) -> Column:
        n = F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), F.substring(turned, i, F.lit(1))) - 1
        return (rest * F.when(n > 9, 100).otherwise(10) + n) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), add)


def _is_valid(kind: Column, hit: Column, value: Column) -> Column:
    """Whether check digits are right, where other text could look alike."""
    grouped = (kind == "card") & (hit != value)
    return F.when(kind == "iban", _mod_97(value) == 1).when(grouped, _with_check_digit(value) == value).otherwise(True)


def _spaced_like(hit: Column, surrogate: Column) -> Column:
    """`surrogate` with the spaces and hyphens of `hit`."""

    def one(i: Column) -> Column:
        c = F.substring(hit, i, F.lit(1))
        return F.when(c.isin(" ", "-"), c).otherwise(F.substring(surrogate, F.length(F.regexp_replace(F.substring(hit, F.lit(1), i), "[ -]", "")), F.lit(1)))

    laid = F.array_join(F.transform(F.sequence(F.lit(1), F.length(hit)), one), "")
    return F.concat(laid, F.substring(surrogate, F.length(F.regexp_replace(hit, "[ -]", "")) + 1, F.length(surrogate)))


def _draw(key: str, draw: int) -> Column:
    """The surrogate of (kind, value) at a draw."""
    kind, value = F.col("kind"), F.col("value")
    seed = F.concat_ws("|", F.lit(key), kind, value, F.lit(str(draw)))
    digest = F.concat(F.sha2(seed, 512), F.sha2(F.concat(seed, F.lit("+")), 512))
    more = max(0, draw - SAME_LENGTH)
    longer = F.concat(value, F.lit("an" * more))

    def octet(i: Column) -> Column:
        return (F.conv(F.substring(digest, i * 2 + 1, F.lit(2)), 16, 10).cast("int") % 254 + 1).cast("string")

    groups = F.transform(F.sequence(F.lit(0), F.lit(6)), lambda i: F.substring(digest, i * 4 + 1, F.lit(4)))
    account = F.concat(F.substring(value, 1, 2), F.lit("00"), _like(F.substring(value, F.lit(5), F.length(value)), digest, ALPHABETS))
    checked = F.concat(F.substring(value, 1, 2), F.lpad((98 - _mod_97(account)).cast("string"), 2, "0"), F.substring(account, F.lit(5), F.length(account)))
    country = F.regexp_extract(value, r"^(?:\+\d{1,3}[ -]?|1[ .-]|\(?0)", 0)
    number = F.concat(value, F.lit("7" * more))
    host = F.regexp_extract(value, r"@(.*)\.[^.]+$", 1)
    user = F.concat(F.substring_index(value, "@", 1), F.lit("an" * more))
    return (
        F.when(kind == "email", F.concat(_like(user, digest, ALPHABETS), F.lit("@"), _like(host, F.reverse(digest), ALPHABETS), F.lit(".example")))
        .when(kind == "ip", F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3)), octet), "."))
        .when(kind == "ip6", F.concat(F.substring(value, 1, 4), F.lit(":"), F.array_join(groups, ":")))
        .when(kind == "iban", checked)
        .when(kind == "token", _like(value, digest, [HEX]))
        .when(kind == "phone", F.concat(country, _like(F.substring(number, F.length(country) + 1, F.length(number)), digest, ALPHABETS)))
        .when(kind == "card", _with_check_digit(_like(number, digest, ALPHABETS)))
        .when(kind == "national_id", _like(number, digest, ALPHABETS))
        .otherwise(_like(longer, digest, ALPHABETS))
    )


def distinct_surrogates(values: DataFrame, key: str) -> DataFrame:
    """(kind, value, surrogate) for each row of `values` (kind, value), no surrogate twice and none a value.

    Of values that draw the same surrogate the least keeps it; the others draw again.
    """
    # Draws are long expressions; spread them, though the rows are few.
    values = stored(values.distinct().repartition(shuffle_partitions(values), "value"), "entities")
    done, left, draw = None, values, 0
    while True:
        drawn = left.repartition(shuffle_partitions(left), "value").withColumn("surrogate", _draw(key, draw))
        free = drawn.join(values.select(F.col("value").alias("surrogate")), "surrogate", "left_anti")
        if done is not None:
            free = free.join(done.select("surrogate"), "surrogate", "left_anti")
        won = free.groupBy("surrogate").agg(F.min(F.struct("kind", "value")).alias("who")).select("who.kind", "who.value", "surrogate")
        won = stored(won, "surrogates")
        done = won if done is None else done.union(won)
        left = stored(left.join(won, ["kind", "value"], "left_anti"), "collided")
        draw += 1
        if not left.limit(1).count():
            return done
        if draw == DRAWS:
            raise ValueError(f"no distinct surrogates after {DRAWS} draws")


def with_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """`docs` (doc_id, text, ...) with personal data in `text` replaced, and `n_replaced`, the places replaced.

    `key` is secret: with it, a rerun gives the same surrogates; without it, they
    tell nothing. A null text stays null, and a text without personal data stays as
    it is. Rows may repeat or lack doc_id. An empty table gives no rows; a column
    already named n_replaced is replaced.
    """
    text = F.col("text")
    columns = [c for c in docs.columns if c != "n_replaced"]
    hits = F.when(text.rlike(HINT), F.regexp_extract_all(text, F.lit(EVERY), F.lit(0)))
    marked = docs.select(*columns, F.monotonically_increasing_id().alias("_row"), hits.alias("_hits"))
    marked = stored(marked, "marked-documents")
    private = F.coalesce(F.size("_hits") > 0, F.lit(False))
    found = marked.where(private).select("_row", F.explode(F.array_distinct("_hits")).alias("hit"))

    # Names keep their title; the surname is what is looked up. Numbers are the same however they are grouped.
    kind, hit = F.col("kind"), F.col("hit")
    found = found.withColumn("kind", _kind(hit)).withColumn(
        "value",
        F.when(kind == "name", F.substring_index("hit", " ", -1)).when(kind.isin("card", "iban"), F.regexp_replace(hit, "[ -]", ""))
        .when(kind == "ip6", F.lower(hit)).otherwise(hit),
    )
    found = stored(found.where(_is_valid(kind, hit, F.col("value"))), "entities-in-documents")
    new = distinct_surrogates(found.select("kind", "value"), key)
    given = F.create_map(*[F.lit(x) for pair in _given_names(key).items() for x in pair])
    before = F.transform(F.split(F.expr("substr(hit, 1, length(hit) - length(value))"), " "), lambda w: F.coalesce(F.try_element_at(given, w), w))
    named = F.when(F.col("kind") == "name", F.concat(F.array_join(before, " "), "surrogate"))
    named = named.when(kind.isin("card", "iban"), _spaced_like(hit, F.col("surrogate"))).otherwise(F.col("surrogate"))
    by_row = stored(
        found.join(new, ["kind", "value"]).groupBy("_row").agg(F.map_from_entries(F.collect_list(F.struct("hit", named.alias("new")))).alias("_new")),
        "replacements",
    )
    between = F.split(text, EVERY, -1)
    rewritten = F.array_join(
        F.zip_with(between, F.col("_hits"), lambda b, h: F.concat(b, F.when(h.isNull(), "").otherwise(F.coalesce(F.try_element_at(F.col("_new"), h), h)))), ""
    )
    # Only texts with personal data are moved to their replacements.
    changed = marked.where(private).join(by_row, "_row", "left").select(
        *[F.when(F.col("_new").isNull(), text).otherwise(rewritten).alias(c) if c == "text" else F.col(c) for c in columns],
        F.when(F.col("_new").isNull(), 0).otherwise(F.size(F.filter("_hits", lambda h: F.map_contains_key(F.col("_new"), h)))).alias("n_replaced"),
    )
    return changed.union(marked.where(~private).select(*columns, F.lit(0).alias("n_replaced")))
