"""Personal data and secrets replaced by keyed surrogates of the same kind.

Entities are found by pattern: e-mail addresses, telephone and card numbers, IP
addresses, access keys and passwords, and names introduced by a known given name
or a title, with all other mentions of the surname in the same text. Each distinct entity gets one surrogate for the whole corpus, so
mentions of one person or address still belong together; surrogates that
collide with each other or with an entity of the corpus are drawn again, so
different entities stay different. Everything is built from Spark's own
expressions, joins and aggregates.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodia.llm.components import written
from custodia.llm.given_names import BY_LETTER, GIVEN_NAMES
from custodia.session import work_dir

#: Grouped by first letter, which settles most places at once.
GIVEN = "(?:" + "|".join(f"{first}(?:{'|'.join(rest)})" for first, rest in BY_LETTER.items()) + r")(?!\p{L})"
TITLE = r"(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Sra)"
SURNAME = r"\p{Lu}\p{Ll}+(?:-\p{Lu}\p{Ll}+)?"

#: What each kind of entity looks like. No two kinds share a value. Cheap tests of a place's own character come first.
EMAIL = r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
IP = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d]|\.\d)"
#: Telephone numbers: international in any grouping, then as grouped in North America, France, Spain and Germany.
PHONE = (r"(?<![\w+])(?:\+\d(?:[ ./()-]{0,3}\d){7,14}(?!\d)"
         r"|(?:\+?\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
         r"|(?<![\d,.][.,-])(?:0[1-9](?:(?: \d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4}|\d{8})"
         r"|[6-9]\d\d(?:(?: \d{3}){2}|(?:-\d{3}){2}|(?: \d\d){3})|[89]\d \d{3} \d\d \d\d"
         r"|(?=\(?0(?:[ ()/-]{0,3}\d){7,11}(?![ -]?\d))(?:\(0[1-9]\d{1,4}\)|0[1-9]\d{1,4}(?=[ /-])) ?[/-]? ?\d{3,}(?:[ -]\d{2,})*)(?![ -]?\d))")
COUNTRY = r"^\+?\d{1,3}(?=[ .-]?\()|^\+\d{1,3}|^\(?0"
SSN = r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"
CARD = r"(?<![\w.-])\d(?:[ -]?\d){11,18}(?![\w-])"
ACCESS_KEY = r"(?<!\w)(?:AKIA|ASIA)[0-9A-Z]{16}(?!\w)"
SECRET = (r"""(?<=[=:]\s{0,2}["']?)(?<=(?:password|passwd|secret|token|api_key|apikey)\s{0,2}[=:]\s{0,2}["']?)"""
          r"[A-Za-z0-9/+_-]{8,}")
NAMED = rf"(?<= )(?:(?<=(?<!\p{{L}}){GIVEN} )|(?<=(?<!\p{{L}}){TITLE}\.? )){SURNAME}"
NAME = rf"(?:(?<!\p{{L}}){GIVEN}(?= {SURNAME})|{NAMED})"
ENTITY = rf"(?=[\d+(])(?:{IP}|{PHONE}|{SSN}|{CARD})|(?=\p{{Lu}})(?:{ACCESS_KEY}|{NAME})|{SECRET}|{EMAIL}"
#: Every text with an entity has one of these, which most texts don't.
SIGN = rf"[\d@=:]|(?=\p{{Lu}})(?:{GIVEN}|{TITLE})[. ]"
#: Given names alone are no surnames to look for.
ALONE = rf"^{GIVEN}$"

#: A character is replaced by one of its own class; others stay as they are.
CLASSES = ("0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ",
           "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ")
HEX = ("0123456789", "abcdef")


def _draw(seed: Column, i: Column) -> Column:
    """The i-th number from 0 to 65535 of a stream that ``seed``, 128 hexadecimal digits, stands for."""
    return F.conv(F.substring(seed, (i % 32) * 4 + 1, F.lit(4)), 16, 10).cast("int")


def _scrambled(value: Column, seed: Column, classes: tuple[str, ...] = CLASSES) -> Column:
    def other(c: Column, i: Column) -> Column:
        out = c
        for members in classes:
            out = F.when(F.contains(F.lit(members), c), F.substring(F.lit(members), _draw(seed, i) % len(members) + 1, F.lit(1))).otherwise(out)
        return out

    return F.array_join(F.transform(F.split(value, ""), other), "")


def _given_name(value: Column, key: str) -> Column:
    """Another given name of the same script and gender; null for any other value."""
    out = F.lit(None).cast("string")
    for (script, gender), names in GIVEN_NAMES.items():
        step = F.conv(F.substring(F.sha2(F.lit(f"{key}|{script}|{gender}"), 256), 1, 6), 16, 10).cast("int") % (len(names) - 1) + 1
        place = F.array_position(F.lit(names), value).cast("int")
        out = F.when(place > 0, F.element_at(F.lit(names), (place - 1 + step) % len(names) + 1)).otherwise(out)
    return out


def _surrogate(value: Column, attempt: Column, key: str) -> Column:
    """The keyed surrogate of an entity other than a given name, at the given attempt."""
    def seed(of: Column) -> Column:
        return F.sha2(F.concat_ws("|", F.lit(key), attempt.cast("string"), of), 512)

    own = seed(value)
    longer = F.concat(value, F.repeat(F.right(value, F.lit(1)), F.floor(attempt / 4).cast("int")))
    host = F.regexp_extract(value, "@(.*)\\.[^.]+$", 1)
    # A longer name finds free addresses where the short ones are taken or have nothing to exchange, as in -@-.-
    mailbox = F.concat(F.substring_index(value, "@", 1), F.repeat(F.lit("x"), F.floor(attempt / 4).cast("int")))
    email = F.concat(_scrambled(mailbox, own), F.lit("@"), _scrambled(host, seed(host)),
                     F.regexp_extract(value, "\\.[^.]+$", 0))
    address = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: (_draw(own, i) % 254 + 1).cast("string")), ".")
    country = F.regexp_extract(value, COUNTRY, 0)
    phone = F.concat(country, _scrambled(F.substr(value, F.length(country) + 1), own))
    drawn = F.concat(F.left(value, F.lit(1)), _scrambled(F.substr(value, F.lit(2), F.length(value) - 2), own))
    digits = F.regexp_replace(drawn, "[ -]", "")
    valid = F.call_function("luhn_check", F.regexp_replace(value, "[ -]", ""))
    endings = F.filter(F.array(*[F.lit(str(d)) for d in range(10)]),
                       lambda d: F.call_function("luhn_check", F.concat(digits, d)) == valid)
    card = F.concat(drawn, F.element_at(endings, _draw(own, F.lit(31)) % F.size(endings) + 1))
    access_key = F.concat(F.left(value, F.lit(4)), _scrambled(F.substr(value, F.lit(5)), own))
    return (F.when(F.contains(value, F.lit("@")), email)
            .when(value.rlike(f"^(?:{IP})$"), address)
            .when(value.rlike(f"^(?:{PHONE})$"), phone)
            .when(value.rlike(f"^(?:{CARD})$"), card)
            .when(value.rlike(f"^(?:{ACCESS_KEY})$"), access_key)
            .when(value.rlike("^[0-9a-f]+$"), _scrambled(longer, own, HEX))
            .otherwise(_scrambled(longer, own)))


def surrogates(values: DataFrame, key: str) -> DataFrame:
    """One surrogate for each distinct entity of ``values`` (value), no two alike and none an entity itself.

    Given names are exchanged within their list, which keeps them distinct.
    """
    folder = work_dir(values.sparkSession, "surrogates")
    values = written(values.select("value", _given_name(F.col("value"), key).alias("surrogate")), f"{folder}/values")
    done = values.where("surrogate IS NOT NULL")
    pending = values.where("surrogate IS NULL").select("value")
    attempt = 0
    while not pending.isEmpty():
        drawn = pending.select("value", _surrogate(F.col("value"), F.lit(attempt), key).alias("surrogate"))
        first = drawn.groupBy("surrogate").agg(F.min("value").alias("value"))
        free = first.join(values.select(F.col("value").alias("surrogate")), "surrogate", "left_anti")
        if attempt:
            free = free.join(done.select("surrogate"), "surrogate", "left_anti")
        free = written(free.select("value", "surrogate"), f"{folder}/{attempt}")
        done = done.unionByName(free)
        pending = pending.join(free, "value", "left_anti")
        attempt += 1
    return done


def secret_key() -> str:
    """The secret in PII_KEY; without one, a secret drawn for this run alone, so nobody can work out its surrogates."""
    return os.environ.get("PII_KEY") or secrets.token_hex(32)


def _entities(text: Column) -> Column:
    """The pattern of a text's entities: those of any text, and the surnames that it introduces wherever they stand alone."""
    surnames = F.array_distinct(F.regexp_extract_all(text, F.lit(rf"(?=\p{{Lu}}){NAMED}"), F.lit(0)))
    surnames = F.filter(surnames, lambda name: ~name.rlike(ALONE))
    own = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join(surnames, "|"), F.lit(rf")(?!\p{{L}})|{ENTITY}"))
    return F.when(F.size(surnames) > 0, own).otherwise(F.lit(ENTITY))


def replace_entities(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with every entity in its whole texts replaced by its surrogate; other text and columns are unchanged.

    ``key`` is a secret: the same key gives the same surrogates. Null and empty
    texts stay. Texts without entities are not shuffled; equal texts are
    searched once.
    """
    found = F.col(text).rlike(SIGN) & F.col(text).rlike(ENTITY)
    clean = docs.where(~F.coalesce(found, F.lit(False)))
    touched = docs.where(found)
    touched = touched.select(F.unhex(F.sha2(F.col(text), 256)).alias("digest"), F.struct("*").alias("doc"))
    body = F.col("doc").getField(text)
    mentions = (touched.dropDuplicates(["digest"]).select("digest", F.posexplode(F.regexp_extract_all(body, _entities(body), F.lit(0))))
                .select("digest", "pos", F.col("col").alias("value")))
    mentions = written(mentions, f"{work_dir(docs.sparkSession, 'entities')}/mentions")
    renamed = mentions.join(surrogates(mentions.select("value").distinct(), key), "value")
    by_text = renamed.groupBy("digest").agg(F.sort_array(F.collect_list(F.struct("pos", "surrogate"))).getField("surrogate").alias("new"))
    whole = F.array_join(F.zip_with(F.split(body, _entities(body), -1), "new", lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    changed = touched.join(by_text, "digest").select(*[(whole if c == text else F.col("doc").getField(c)).alias(c) for c in docs.columns])
    return clean.unionByName(changed)
