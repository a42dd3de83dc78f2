"""Replace personal data by keyed surrogates of the same kind and form.

The same detail always gets the same surrogate, however it is written, so what
belonged together still does, and different details never share one. Given and
family names are details of their own, so people keep them under any title. A
surrogate follows from a secret key and the detail itself, and takes the form
of each mention. All details of the corpus are gathered once, each with its
first surrogate; those whose surrogate collides with another, or is itself a
real detail of the corpus, draw again until all are distinct.
"""

from __future__ import annotations

import hashlib
import re
import secrets
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobspark.llm.common import read_documents, saved, unused

#: Titles that come before names, by the gender of the names that follow.
TITLES = {
    "f": ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Signora", "Г-жа", "Госпожа"],
    "m": ["Mr", "Herr", "Monsieur", "Señor", "Signor", "Г-н", "Господин"],
    "n": ["Dr", "Prof"],
}
#: Endings of the given names of surrogates by script and gender, and syllables for what comes before and for family names.
GIVEN = {
    "latin": {"f": ["ia", "ina", "ella", "ette"], "m": ["us", "ian", "ert", "ik"]},
    "cyrillic": {"f": ["ина", "ия", "ена", "ана"], "m": ["ор", "ислав", "ий", "им"]},
}
SYLLABLES = {
    "latin": ["ba", "den", "fa", "gor", "hal", "kin", "lo", "mar", "nel", "per", "ros", "san", "tor", "val", "wen", "zi"],
    "cyrillic": ["ба", "вен", "гор", "дан", "за", "кол", "лу", "мар", "нев", "пол", "рог", "сан", "тор", "фед", "хар", "чер"],
}
#: Kinds that are written with different separators.
SPACED = ("card", "iban", "phone", "ssn")
WORD = r"[^\W\d_]"
NAME = rf"[A-ZÀ-ÞА-Я]{WORD}+(?:-[A-ZÀ-ÞА-Я]{WORD}+)?"

#: Kinds of details: a literal of which every match has one, and the pattern; a group named "it" is the detail.
KINDS: dict[str, tuple[str, re.Pattern]] = {
    "email": ("@", re.compile(r"(?<![\w.+-])[\w.+-]{1,64}@(?:[\w-]+\.)+[^\W\d_]{2,}")),
    "secret": ("", re.compile(
        r"(?i:password|passwd|pwd|secret|token|api[_-]?key)\"?\s{0,2}[=:]\s{0,2}[\"']?(?P<it>[^\s\"',;]*\d[^\s\"',;]*)")),
    "cloud_key": ("AKIA", re.compile(r"(?<!\w)AKIA[A-Z0-9]{16}(?!\w)")),
    "hex_key": ("", re.compile(r"(?<!\w)(?=[a-f]*\d)[0-9a-f]{32,128}(?!\w)")),
    "iban": ("", re.compile(r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)")),
    "card": ("", re.compile(r"(?<![\w.])[3-6]\d{3}([ -]?)\d{4}\1\d{4}\1\d{1,7}(?![\w])")),
    "phone": ("", re.compile(
        r"(?<![\w.])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}|(?:\(\d{3}\) ?|\d{3}[-.])\d{3}[-.]\d{4})(?![\w])")),
    "ssn": ("-", re.compile(r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])")),
    "ip": (".", re.compile(r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)")),
    "name": ("", re.compile(rf"(?<!\w)(?:{'|'.join(t for g in TITLES.values() for t in g)})\.? (?P<it>{NAME}(?: {NAME})?)")),
}
DIGIT = re.compile(r"\d")
CAPITALISED = re.compile(rf"(?<!\w){NAME}(?!\w)")
#: Words outside addresses and the like.
PLAIN_WORD = re.compile(rf"(?<![\w.@/+-]){WORD}+(?![\w@/+-]|\.\w)")
#: A plus sign and the country code of a phone number.
COUNTRY = re.compile(r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})")


def _check_sum(digits: list[int]) -> int:
    """Luhn sum of a card number; a multiple of ten if the number is valid."""
    doubled = [d * (2 if i % 2 else 1) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled)


def _matches(kind: str, pattern: re.Pattern, text: str) -> Iterator[re.Match]:
    """Matches of a kind's pattern; for cards, only numbers whose check digit is right.

    With a plus sign in front, only numbers of 8 to 15 digits are phone numbers.
    """
    if kind != "card":
        yield from (m for m in pattern.finditer(text)
                    if kind != "phone" or m.group()[0] != "+" or 8 <= sum(map(str.isdecimal, m.group())) <= 15)
        return
    at = 0
    while m := pattern.search(text, at):
        valid = _check_sum([int(c) for c in m.group() if c.isdecimal()]) % 10 == 0
        # A card may begin at a later group of digits that are none from the first on.
        at = m.end() if valid else m.start() + 1
        if valid:
            yield m


def _names(text: str, titled: list[tuple[int, int]]) -> list[tuple[int, int, str]]:
    """All mentions of the names that stand after a title somewhere in the text, with or without one.

    A part of a name that the text also has as a word in lower case only counts
    after a title or within the full name.
    """
    given, family, full, found = {}, set(), {}, []
    for start, end in titled:
        title = text[:start].rstrip(" .").rpartition(" ")[2].rpartition("\n")[2]
        gender = next((g for g, titles in TITLES.items() if title in titles), "n")
        found.append((start, end, f"name_{gender}"))
        first, _, last = text[start:end].lower().rpartition(" ")
        family.add(last)
        if first:
            given[first] = min(gender, given.get(first, "n"))
            full[f"{first} {last}"] = given[first]
    # A single word after a title may be the given name of someone whom the text names in full.
    family -= given.keys() - {name.rpartition(" ")[2] for name in full}
    found = [(a, b, f"given{k[4:]}" if (w := text[a:b].lower()) in given and w not in family else k) for a, b, k in found]
    plain = set(PLAIN_WORD.findall(text))
    words = list(CAPITALISED.finditer(text))
    for word, after in zip(words, [*words[1:], None]):
        start, end = word.span()
        if after and after.start() == end + 1 and (gender := full.get(text[start:after.end()].lower())):
            found.append((start, after.end(), f"name_{gender}"))
        elif (name := word.group().lower()) in plain:
            continue
        elif name in family:
            found.append((start, end, "name_n"))
        elif name in given:
            found.append((start, end, f"given_{given[name]}"))
    return found


def find(text: str) -> list[tuple[int, int, str]]:
    """Details of a text as (start, end, kind); where two overlap, the one that begins first, then the longer, counts."""
    found, digits = [], DIGIT.search(text)
    for kind, (literal, pattern) in KINDS.items():
        if literal in text and (digits or kind in ("email", "name")):
            group = "it" if "it" in pattern.groupindex else 0
            spans = [m.span(group) for m in _matches(kind, pattern, text)]
            found += (_names(text, spans) if spans else []) if kind == "name" else [(*span, kind) for span in spans]
    out: list[tuple[int, int, str]] = []
    for start, end, kind in sorted(found, key=lambda f: (f[0], -f[1])):
        if not out or start >= out[-1][1]:
            out.append((start, end, kind))
    return out


def named(kind: str, mention: str) -> list[tuple[str, str]]:
    """What a mention stands for, as (kind, detail) in a form that all its spellings share; a full name has two parts."""
    if kind.startswith(("name", "given")):
        first, _, last = mention.lower().rpartition(" ")
        if kind.startswith("given"):
            return [(kind, last)]
        return [(f"given{kind[4:]}", first)] * bool(first) + [("family", last)]
    if kind == "email":
        return [(kind, "".join(low if len(low := c.lower()) == 1 else c for c in mention))]
    if kind in SPACED:
        # Phone numbers without a country code are only found in their North American form.
        sign = "" if kind != "phone" else "+" if mention[0] == "+" else "+1"
        return [(kind, sign + "".join(c for c in mention if c.isalnum()))]
    return [(kind, mention)]


def laid_out(kind: str, mention: str, new: list[str]) -> str:
    """The surrogates of what a mention stands for, in the mention's separators and case."""
    if kind.startswith(("name", "given")):
        return " ".join(new).upper() if mention.isupper() else " ".join(new).title()
    if kind == "email":
        more = len(new[0]) - len(mention)
        return new[0][:more] + "".join(n.upper() if c.isupper() else n for n, c in zip(new[0][more:], mention))
    if kind in SPACED:
        # The mention may lack the country code that its surrogate has; a longer surrogate goes on behind its end.
        known = sum(c.isalnum() for c in named(kind, mention)[0][1]) - sum(map(str.isalnum, mention))
        left = iter([c for c in new[0] if c.isalnum()][known:])
        return "".join([next(left) if c.isalnum() else c for c in mention] + [*left])
    return new[0]


def _stream(key: bytes, kind: str, detail: str, draw: int) -> int:
    text = f"{kind}\0{draw}\0{detail}".encode()
    return int.from_bytes(hashlib.blake2b(text, key=key, digest_size=64).digest(), "big")


def surrogate(key: bytes, kind: str, detail: str, draw: int = 0) -> str:
    """The surrogate number ``draw`` of a mention. It has the mention's kind, length, separators, case and script.

    Cards keep a valid check digit, addresses of hosts stay addresses, and
    names match in gender, script and number of parts.
    """
    return laid_out(kind, detail, [_drawn(key, *it, draw) for it in named(kind, detail)])


def _drawn(key: bytes, kind: str, detail: str, draw: int) -> str:
    """The surrogate number ``draw`` of a detail as ``named`` gives it, in the same form."""
    # After some collisions there may be too few surrogates of this form left, so they get longer.
    longer = max(0, draw - 2)
    number = _stream(key, kind, detail, draw)

    def take(n: int) -> int:
        nonlocal number
        if number < n << 32:
            number = _stream(key, kind, detail + str(number), draw)
        number, out = divmod(number, n)
        return out

    if kind == "family" or kind.startswith("given"):
        script = "cyrillic" if re.search("[а-яА-Я]", detail) else "latin"
        syllables = SYLLABLES[script]
        made = lambda n: "".join(syllables[take(len(syllables))] for _ in range(n))
        if kind == "family":
            return made(4 + longer)
        endings = GIVEN[script][kind[-1] if kind[-1] in "fm" else "fm"[take(2)]]
        return made(2 + longer) + endings[take(len(endings))]
    if kind == "ip":
        return ".".join(str(1 + take(254)) for _ in range(4))
    if kind in ("secret", "email"):
        detail = "0a"[kind == "email"] * longer + detail
    elif kind in SPACED:
        detail += "0" * longer
    hexadecimal = re.fullmatch("[0-9a-f]+", detail) and re.search("[a-f]", detail)
    keep = {"email": detail.rfind("."), "cloud_key": 4, "iban": 2, "card": 1}.get(kind, 0)
    if kind == "phone":
        keep = COUNTRY.match(detail).end()
    out = []
    for i, c in enumerate(detail):
        if i < keep and kind != "email" or i >= keep and kind == "email":
            out.append(c)
        elif hexadecimal:
            out.append("0123456789abcdef"[take(16)])
        elif c.isdecimal():
            out.append(str(take(10)))
        elif c.isalpha():
            first, size = (0x430, 32) if "а" <= c.lower() <= "я" else (97, 26)
            letter = chr(first + take(size))
            out.append(letter.upper() if c.isupper() else letter)
        else:
            out.append(c)
    if kind == "card":
        places = [i for i, c in enumerate(out) if c.isdecimal()]
        out[places[-1]] = "0"
        out[places[-1]] = str(-_check_sum([int(out[i]) for i in places]) % 10)
    return "".join(out)


def details(text: Column) -> Column:
    """Array column of the different details of a text: kind and detail, as ``named`` gives them."""

    @F.pandas_udf("array<struct<kind:string,detail:string>>")
    def listed(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "detail": d} for k, d in sorted({it for a, b, k in find(t) for it in named(k, t[a:b])})]
                          if t else [] for t in texts])

    return listed(text)


def distinct_surrogates(found: DataFrame, key: bytes) -> DataFrame:
    """Surrogates of all different details of ``found`` (kind, detail), no two alike and none a real detail.

    Given names of unknown gender share the surrogate of the same name with a known one.
    """

    @F.pandas_udf("string")
    def drawn(kind: pd.Series, detail: pd.Series, draw: pd.Series) -> pd.Series:
        return pd.Series([_drawn(key, k, d, int(n)) for k, d, n in zip(kind, detail, draw)], dtype=object)

    gendered = F.min(F.when(F.col("kind").isin("given_f", "given_m"), F.col("kind"))).over(Window.partitionBy("detail"))
    same = F.when(F.col("kind") == "given_n", gendered)
    listed = saved(found.groupBy("kind", "detail").count().drop("count").withColumn("same", same))
    real = listed.where("same IS NULL").drop("same")
    held, draw = saved(real.withColumn("surrogate", drawn("kind", "detail", F.lit(0)))), 0
    while True:
        first = Window.partitionBy("surrogate").orderBy("kind", "detail")
        known = real.select(F.col("detail").alias("surrogate")).distinct().withColumn("real", F.lit(True))
        judged = held.withColumn("turn", F.row_number().over(first)).join(known, "surrogate", "left")
        judged = saved(judged.withColumn("clash", (F.col("turn") > 1) | F.col("real").isNotNull()))
        if judged.where("clash").isEmpty():
            shared = held.select(F.col("kind").alias("same"), "detail", "surrogate")
            return held.unionByName(listed.join(shared, ["same", "detail"]).select("kind", "detail", "surrogate"))
        draw += 1
        again = F.when(F.col("clash"), drawn("kind", "detail", F.lit(draw))).otherwise(F.col("surrogate"))
        held = saved(judged.select("kind", "detail", again.alias("surrogate")))


def replace_details(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` (doc_id, text) with personal data replaced in ``text``, plus _n_replaced, which replaces a column of that name.

    Texts without any stay as they are, null and empty ones too. Rows that
    share a doc_id, or have none, are each replaced in full. An empty table
    stays empty.
    """
    # Rows without a doc_id go by their text.
    row = F.coalesce(F.col("doc_id").cast("string"), F.md5(F.col("text").cast("binary")))
    docs = docs.drop("_n_replaced")
    owner, given, new = (unused(docs, name) for name in ("owner", "given", "new"))
    listed = docs.select(row.alias(owner), F.explode(details(F.col("text"))).alias("d"))
    found = saved(listed.select(owner, "d.*").distinct())
    pairs = found.join(distinct_surrogates(found, key), ["kind", "detail"])
    by_row = pairs.groupBy(owner).agg(
        F.map_from_entries(F.collect_set(F.struct(F.concat_ws("\0", "kind", "detail"), "surrogate"))).alias(given))

    @F.pandas_udf("text string, n long")
    def replaced(texts: pd.Series, given: pd.Series) -> pd.DataFrame:
        out, counts = [], []
        for text, pairs in zip(texts, given):
            parts, at, n = [], 0, 0
            pairs = dict(pairs) if pairs is not None else {}
            for start, end, kind in find(text) if text and pairs else ():
                mention = text[start:end]
                parts += [text[at:start], laid_out(kind, mention, [pairs["\0".join(it)] for it in named(kind, mention)])]
                at, n = end, n + 1
            out.append("".join([*parts, text[at:]]) if n else None)
            counts.append(n)
        return pd.DataFrame({"text": pd.Series(out, dtype=object), "n": counts})

    joined = docs.join(by_row, row == by_row[owner], "left")
    done = joined.withColumn(new, replaced(F.when(F.col(given).isNotNull(), F.col("text")), F.col(given)))
    text = F.coalesce(f"{new}.text", "text").alias("text")
    return done.select(*[text if c == "text" else F.col(c) for c in docs.columns], F.col(f"{new}.n").alias("_n_replaced"))


def surrogate_report(spark: SparkSession, folder: str, key: bytes | None = None) -> DataFrame:
    """All documents with personal data replaced: doc_id, text, n_replaced.

    Runs that share a ``key`` give the same surrogates; without one, a run makes its own.
    """
    docs = read_documents(spark, folder).select("doc_id", "text")
    done = replace_details(docs, key or secrets.token_bytes(32))
    return done.select("doc_id", "text", F.col("_n_replaced").alias("n_replaced"))
