"""Credentials in text: patterns propose strings, a random forest removes the false positives.

Candidates are long strings of letters and digits, keys that begin in a known way, and whatever stands right
behind the name of a credential. The forest judges their length, how often the kind of character changes, how much of them is
made of dictionary words, whether they belong to a path, and the words beside them. Everything runs as
DataFrame operations, and only texts with a candidate are taken apart.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
CREDENTIAL = (
    r"(?i:secret(?!ar)|token|passwo?r?d|passphrase|pwd|credential|api[_-]?key|access[_-]?key|private[_-]?key|auth(?!or(?!i[sz])))"
)
HARMLESS = r"(?i)(?:commit|checksum|digest|sha-?\d*|md5|uuid|etag|revision|version|build|example|sample|blob)"
# A credential's name with what stands between it and the value.
ASSIGNED = CREDENTIAL + r"[\w-]{0,40}+(?:\\*[\"'])?[\x20\x09]{0,4}[:=]"
NAMED = ASSIGNED + r"[\x20\x09-\x0D]*+(?i:(?:bearer|basic)\x20++)?+(?:\\*[\"'])?+"
# A value in quotes goes up to the same quote. One without goes up to white space, a quote, a tag or the next
# name or key of a list; punctuation at its end is not part of it.
QUOTED = r"(?<=([\"']))(?:(?!\\*\1)[^\\\r\n]|\\(?!\1\s*+[,:}\]])[^\r\n]){4,}+(?=\\*\1)"
NEXT = r"(?:amp;)?\s*+[\"']?(?:[\w.-]{1,60}+[\"']?[:=]|[A-Za-z0-9+/_-]{16})"
PLAIN = (
    r"(?!\w++://|[\w.-]++:\s|[\w-]*?" + ASSIGNED + r")"
    r"(?:[^\s\"'`<,;&|.)\]}]|<(?![/!A-Za-z])|[,;&|](?!" + NEXT + r")(?![,;.)\]}]*+(?:[\s\"'`<]|$))|[.)\]}](?![,;.)\]}]*+(?:[\s\"'`<]|$))){4,}+"
)
# Keys that are known by how they begin, and JSON web tokens with payload and signature.
KNOWN = (
    r"(?<![A-Za-z0-9+/_-])(?:eyJ[\w-]++(?:\.[\w-]++)++|A(?:KIA|SIA|IDA|ROA|GPA|NPA|BIA|CCA)[A-Z0-9]{16}(?![A-Za-z0-9])"
    r"|gh[oprsu]_[A-Za-z0-9]{20,}+|github_pat_\w{20,}+|glpat-[\w-]{16,}+|xox[a-z]-[\w-]{10,}+|[prs]k_(?:live|test)_\w{10,}+"
    r"|sk-[\w-]{20,}+|AIza[\w-]{30,}+|SG\.[\w-]{10,}+\.[\w-]{10,}+)"
)
MIXED = (
    r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])(?![\w-]*?" + ASSIGNED + ")"
    r"[A-Za-z0-9+/_-]{16,}+(?:={1,2}(?![\w\"'=]))?"
)
BARE = f"{KNOWN}|{MIXED}"
CANDIDATE = f"{NAMED}(?:{QUOTED}|{PLAIN})|{BARE}"
WORD_PATH = r"://|/[\w.-]+/|\.[a-z]{2,4}$|^[\w-]+(?:/[\w-]+)+"
CODE = r"^[$%<{\[(]+\w|^\w+(?:\.[A-Za-z_]\w*)*[(\[]|^[A-Za-z_]\w*(?:\.[A-Za-z_]\w*)+$"
OWN_WORD = r"[^\s\"'?&=,;(){}<>\[\]]*"
MASK = "[SECRET]"
NEIGHBOURS = 3
NEAR_CHARS = 200

# Words that make up identifiers, placeholders and file names.
DICTIONARY = (
    "about account admin after all and app are array base before block body build button cache call case change "
    "check class client code color column command config content context count create current data date default "
    "delete demo description device document error event example false field file filter first font for format "
    "from function get global group handle has header here host image index info input insert item join key label "
    "last layout length level line link list load local log main map max message method min mode model module name "
    "network new next node not null number object option order out output page param parse part password path place "
    "point position process product property query read record remove replace request response result return row "
    "sample schema script search select server service session set show size sort source start state status string "
    "style system table tag task temp template test text the this time title token top total true type update url "
    "use user util value version view web width window with word work write xxxx your"
).split()

FEATURES = (
    "length", "transitions", "digits", "distinct", "dictionary", "in_path", "assigned", "credential_near", "harmless_near",
    "symbols", "known", "code",
)


def candidates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(`key`, place, value, before, word, after) for every candidate; none for a null or empty text. `place` counts
    the places in the text where a candidate begins, from 0.

    `before` reaches back to the candidate before it at most, so that each one is judged by its own name.
    Behind a credential's name, any value of four characters or more is a candidate, and so is every key in it."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where(F.col("text").rlike(CANDIDATE))
    matches = F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0))
    rows = rows.select("key", matches.alias("match"), F.split("text", CANDIDATE, -1).alias("left"))
    rows = rows.withColumn("right", F.slice("left", F.lit(2), F.size("match")))
    zipped = F.posexplode(F.arrays_zip("match", "left", "right")).alias("place", "at")
    each = rows.select("key", zipped).select("key", "place", "at.*").where("match IS NOT NULL")
    name = F.regexp_extract("match", f"^{NAMED}", 0)
    each = each.withColumn("whole", F.substr("match", F.length(name) + 1))
    inner = F.regexp_extract_all("whole", F.lit(BARE), F.lit(0))
    each = each.select(
        "key",
        "place",
        F.explode(F.array_distinct(F.concat(F.array("whole"), inner))).alias("value"),
        F.concat(F.right("left", F.lit(NEAR_CHARS)), name).alias("left"),
        F.left("right", F.lit(NEAR_CHARS)).alias("right"),
    )
    spaced = lambda c: F.regexp_replace(c, SPACE, " ")
    return each.select(
        F.col("key").alias(key),
        "place",
        "value",
        F.substring_index(spaced(F.col("left")), " ", -NEIGHBOURS - 1).alias("before"),
        F.concat(F.regexp_extract("left", OWN_WORD + "$", 0), "value", F.regexp_extract("right", "^" + OWN_WORD, 0)).alias("word"),
        F.substring_index(spaced(F.regexp_replace("right", r"^\S+", "")), " ", NEIGHBOURS + 1).alias("after"),
    )


def _share(part: Column) -> Column:
    return part / F.length("value")


def with_features(found: DataFrame) -> DataFrame:
    """Adds the numbers that the forest judges."""
    kinds = F.col("value")
    for pattern, kind in (("[a-z]", "a"), ("[A-Z]", "B"), ("[0-9]", "0"), ("[^aB0]", "-")):
        kinds = F.regexp_replace(kinds, pattern, kind)
    runs = F.length(F.regexp_replace(kinds, r"(.)\1+", "$1"))
    left = F.length(F.regexp_replace(F.lower("value"), "|".join(sorted(DICTIONARY, key=len, reverse=True)), ""))
    return found.withColumns(
        {
            "length": F.length("value").cast("double"),
            "transitions": _share(runs - 1),
            "digits": _share(F.length(F.regexp_replace("value", "[^0-9]", ""))),
            "distinct": _share(F.size(F.array_distinct(F.split(F.lower("value"), "")))),
            "dictionary": 1 - _share(left),
            "in_path": F.col("word").rlike(WORD_PATH).cast("double"),
            "assigned": F.col("before").rlike(r"[:=][\x20\"'\\]*$").cast("double"),
            "credential_near": F.col("before").rlike(CREDENTIAL).cast("double"),
            "harmless_near": F.concat_ws(" ", "before", "after").rlike(HARMLESS).cast("double"),
            "symbols": _share(F.length(F.regexp_replace("value", r"[\w\s]", ""))),
            "known": F.col("value").rlike(f"^(?:{KNOWN})").cast("double"),
            "code": F.col("value").rlike(CODE).cast("double"),
        }
    )


def example_findings(spark: SparkSession, rows: int = 4000) -> DataFrame:
    """Labelled findings to start from: (doc_id, text, label), with 1 for a credential.

    They are made from templates, with random-looking values from hashes of the row number. Replace them
    with findings from your own reviews as soon as you have some."""
    digest = lambda salt, bits=256: F.sha2(F.concat(F.col("id").cast("string"), F.lit(salt)), bits)
    packed = lambda salt: F.regexp_replace(F.base64(F.unhex(digest(salt))), "=", "")
    pick = lambda salt, options: F.element_at(F.array(*options), (F.pmod(F.xxhash64("id", F.lit(salt)), len(options)) + 1).cast("int"))
    words = F.split(F.lit(" ".join(DICTIONARY)), " ")
    word = lambda salt: F.get(words, F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(len(DICTIONARY))).cast("int"))
    size = F.lit(20) + F.pmod(F.xxhash64("id"), F.lit(21)).cast("int")
    value = pick(1, [F.sha1(digest("a")), F.md5(digest("b")), F.substring(packed("c"), F.lit(1), size), F.substring(digest("d"), F.lit(1), size)])
    value = F.when(F.pmod(F.xxhash64("id", F.lit(9)), F.lit(4)) == 0, F.upper(value)).otherwise(value)
    name = pick(2, [F.lit(n) for n in ("token", "api_key", "secret", "password", "AUTH_TOKEN", "aws_secret_access_key", "TOKEN")])
    signed = F.concat_ws(".", *(F.concat(F.lit(start), F.translate(packed(salt), "+/", "-_")) for start, salt in (("eyJ", "j"), ("eyJ", "k"), ("", "l"))))
    # What people choose: a word with some letters replaced, and punctuation and digits, or random characters.
    mark = lambda salt: pick(salt, [F.lit(c) for c in "!@#$%^*?-_"])
    chosen = pick(17, [
        F.concat(F.translate(word(40), "aeo", "@30"), mark(18), F.translate(word(41), "aos", "@0$"), F.pmod("id", F.lit(1000)).cast("string")),
        F.concat(F.initcap(word(42)), F.pmod("id", F.lit(10000)).cast("string"), mark(19)),
        F.concat(F.substring(packed("n"), 1, 5), mark(43), F.substring(packed("o"), 1, 4), mark(44), F.substring(packed("p"), 1, 3)),
        F.concat(F.translate(word(45), "aeios", "@310$"), mark(46), F.translate(word(47), "aeios", "@310$")),
    ])
    credential = pick(3, [
        F.concat(name, F.lit(' = "'), value, F.lit('"')),
        F.concat(name, F.lit("="), value),
        F.concat(F.lit('"'), name, F.lit('": "'), value, F.lit('",')),
        F.concat(name, F.lit(": "), value),
        F.concat(F.lit("AKIA"), F.substring(F.upper(F.translate(packed("i"), "+/", "")), 1, 16)),
        F.concat(F.lit("AKIA"), F.substring(F.upper(F.translate(packed("m"), "+/0123456789", "")), 1, 16)),
        F.concat(name, pick(15, [F.lit('="'), F.lit(': "'), F.lit('": "')]), chosen, F.lit('"')),
        F.concat(name, pick(16, [F.lit("="), F.lit(": ")]), chosen),
        F.concat(pick(14, [F.lit(""), F.lit("Bearer "), F.concat(name, F.lit(": "))]), signed),
    ])
    compound = F.concat_ws("_", word(4), word(5), word(6), F.pmod("id", F.lit(100)).cast("string"), word(7))
    uuid = F.regexp_replace(F.md5(digest("e")), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")
    harmless = pick(8, [
        F.concat(F.lit("commit "), F.sha1(digest("f"))),
        F.concat(F.lit("sha256: "), digest("g")),
        F.concat(F.lit("uuid = "), uuid),
        F.concat(F.lit("https://example.com/"), word(10), F.lit("/"), F.sha1(digest("h")), F.lit(".png")),
        F.concat(F.lit("src/"), word(11), F.lit("/"), compound, F.lit(".py")),
        F.concat_ws("/", F.lit(""), word(62), word(63), F.concat(word(64), F.pmod("id", F.lit(10)).cast("string")), compound, word(65)),
        F.concat_ws(" ", word(66), pick(67, [F.sha1(digest("q")), F.md5(digest("r")), digest("s"), F.substring(packed("t"), F.lit(1), size)])),
        F.concat_ws("-", F.translate(word(68), "ae", "43"), F.substring(F.md5(digest("u")), 1, 12), word(69)),
        F.concat(name, F.lit(" = "), compound),
        F.concat(name, F.lit(' = "your_'), word(12), F.lit('_here_1234"')),
        F.concat(name, pick(48, [F.lit(": "), F.lit(" = "), F.lit('": ')]), pick(49, [word(50), F.lit("null,"), F.lit("false,"), F.lit("string"), F.lit("required"), F.lit("None")])),
        F.concat(name, F.lit(" = "), word(51), pick(52, [F.lit("."), F.lit("_"), F.lit("(")]), word(53), pick(54, [F.lit("()"), F.lit(""), F.lit(")")])),
        F.concat(name, F.lit(": "), pick(55, [F.lit("${"), F.lit("{{"), F.lit("<")]), F.upper(word(56)), F.lit("_"), F.upper(word(57)), F.lit("}")),
        F.concat(name, F.lit(': "'), F.initcap(word(58)), F.lit(" "), word(59), F.lit(" "), word(60), F.lit(" "), word(61), F.lit('"')),
        compound,
    ])
    label = F.pmod(F.xxhash64("id", F.lit(13)), F.lit(2)).cast("int")
    around = lambda salt: F.concat_ws(" ", word(salt), word(salt + 1), word(salt + 2))
    line = F.concat_ws(" ", around(20), F.when(label == 1, credential).otherwise(harmless), around(30))
    made = spark.range(0, rows, 1, 1).select(F.col("id").alias("doc_id"), line.alias("text"), label.alias("label"))
    return made.checkpoint()  # later steps read the texts many times


def train(findings: DataFrame, trees: int = 40, depth: int = 8) -> PipelineModel:
    """Fits the forest on texts of one finding each, labelled 0 or 1."""
    found = with_features(candidates(findings)).join(findings.select("doc_id", "label"), "doc_id").checkpoint()
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    forest = RandomForestClassifier(labelCol="label", numTrees=trees, maxDepth=depth, seed=5)
    return PipelineModel([assembler, forest.fit(assembler.transform(found.select("label", *FEATURES)))])


def _find(texts: DataFrame, model: PipelineModel) -> DataFrame:
    """(key, place, value, before, score) for every candidate of (key, text) that the forest takes for a credential."""
    judged = model.transform(with_features(candidates(texts, "key")))
    return judged.select("key", "place", "value", "before", vector_to_array("probability")[1].alias("score")).where("score >= 0.5")


def find_secrets(docs: DataFrame, model: PipelineModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(`key`, value, before, score) for every candidate that the forest takes for a credential."""
    found = _find(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), model)
    return found.select(F.col("key").alias(key), "value", "before", "score")


def redact_secrets(docs: DataFrame, model: PipelineModel, text: str = "text") -> DataFrame:
    """The same rows and columns, with every credential in a text replaced by `[SECRET]` where it was found.

    The same characters elsewhere in the text stay. Equal texts share their findings, so neither ids nor other
    columns matter."""
    id_of = F.xxhash64(F.col(text))
    found = _find(docs.select(id_of.alias("key"), F.col(text).alias("text")), model)
    longest_first = F.sort_array(F.collect_set(F.struct("place", F.length("value").alias("size"), "value")), asc=False)
    found = found.groupBy("key").agg(longest_first.alias("found"))
    rows = docs.select(F.struct("*").alias("row"), id_of.alias("key")).join(found, "key", "left")
    whole = F.col("row").getField(text)
    matches = F.regexp_extract_all(whole, F.lit(CANDIDATE), F.lit(0))
    between = F.split(whole, CANDIDATE, -1)

    def cleaned(match: Column, place: Column) -> Column:
        here = F.filter("found", lambda f: f["place"] == place)
        name = F.regexp_extract(match, f"^{NAMED}", 0)
        value = F.aggregate(here, F.substr(match, F.length(name) + 1), lambda v, f: F.replace(v, f["value"], F.lit(MASK)))
        return F.concat(F.get(between, place), name, value)

    clean = F.concat(F.array_join(F.transform(matches, cleaned), ""), F.element_at(between, -1))
    new = F.when(F.col("found").isNull(), whole).otherwise(clean)
    columns = [new.alias(c) if c == text else F.col("row").getField(c).alias(c) for c in docs.columns]
    return rows.select(*columns)
