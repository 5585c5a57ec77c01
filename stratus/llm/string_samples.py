"""Labelled sample strings for the secret models, made without looking at the texts that are scanned.

A key that stands in the texts, however often, so never counts as ordinary.
The samples are drawn from fixed alphabets and words with a fixed seed: every
run trains the same models, whatever the size of the corpus.
"""

from __future__ import annotations

import random
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import DataFrame, SparkSession

SAMPLES = 20_000
#: Alphabets that keys are drawn from: letters and digits, base64 and its form for URLs, letters of one or both cases, base32.
KEY_ALPHABETS = (
    ascii_uppercase + ascii_lowercase + digits,
    ascii_uppercase + ascii_lowercase + digits + "+/",
    ascii_uppercase + ascii_lowercase + digits + "-_",
    ascii_uppercase + ascii_lowercase,
    ascii_lowercase + digits,
    ascii_lowercase,
    ascii_uppercase + "234567",
)
#: Frequent words of English, German, French and Spanish, and of programs and paths.
WORDS = """
the and that have with this from they would there their what about which when make like time just know people into year good some could them other than then
look only come over think also after work first well even want because these give most between through another great information development government
international understanding responsibility organization communication environment relationship performance technology administration available different
important following political national university history education question children business community president research thought whether something
without against during before however although together nothing everything interesting beginning happening weather temperature station reading shipping
der die und das nicht von sie ist des sich mit dem dass er es ein ich auf so eine auch als an nach wie im für man aber aus durch wenn nur war noch werden bei
hat wir was wird sein einen welche sind oder zur um haben einer mir über ihm diese einem ihr uns da zum kann doch vor dieser mich ihn hatte seine mehr am
gesellschaft entwicklung verantwortung geschwindigkeit wissenschaft versicherung regierung bundesrepublik wirtschaft möglichkeit schwierigkeit freundschaft
arbeit zeitung einheit freiheit gesundheit verschieden natürlich wahrscheinlich eigentlich schließlich zwischen rechtschreibung verkehr straßenbahn
que les des est pour qui dans par plus pas sur avec son tout mais comme nous vous sont leur aux cette bien sans être fait deux même aussi elle ont ses peut
développement gouvernement établissement environnement international administration enseignement appartement seulement notamment également toujours beaucoup
quelques question nouveau heureux travaux personnelle traditionnelle naissance connaissance pourquoi aujourd maintenant premier histoire monde pays
los las del una por con para como más pero sus este cuando muy sobre también hasta hay donde quien desde todo nos durante todos uno ellos entre otros ese eso
había antes algunos desarrollo gobierno conocimiento universidad información investigación organización responsabilidad completamente especialmente
generalmente ciudad trabajo mientras nosotros siempre entonces después nacional política historia mundo tiempo persona mujeres hombres
get set add remove update delete create find read write open close load save parse format build test check run start stop init config default value name type
index key list map table column row file path user group order item number string object array buffer stream reader writer handler manager service client
server request response error exception message event listener factory provider context session query result count size length width height version release
http https www com org net html htm php json xml csv txt png jpg pdf src lib bin usr home var local share include main docs images static assets content
download upload archive category product article page post blog news search login account settings profile utf8 sha256 md5 base64 x86 amd64 win32 iso8859
""".encode("ascii", "ignore").decode().split()


def random_key(draw: random.Random) -> str:
    """A string of 16 to 64 independent characters of one alphabet."""
    return "".join(draw.choices(draw.choice(KEY_ALPHABETS), k=draw.randint(16, 64)))


def ordinary_string(draw: random.Random) -> str:
    """A long string as texts have it: joined words, a file path or name, a number, the alphabet or one character repeated."""
    kind = draw.randrange(20)
    if kind == 0:
        return draw.choice("-_=+/" * 10 + ascii_lowercase + ascii_uppercase + digits) * draw.randint(16, 80)
    if kind == 1:
        start = draw.randrange(20)
        return (ascii_lowercase + ascii_uppercase + digits)[start : start + draw.randint(16, 62)]
    if kind <= 3:
        return "".join(draw.choices(digits, k=draw.randint(16, 24)))
    words = draw.choices(WORDS, k=draw.randint(3, 8))
    if kind <= 6:
        words = [w.capitalize() for w in words]
    elif kind <= 8:
        words = [w.upper() for w in words]
    elif kind <= 12:
        return words[0] + "".join(w.capitalize() for w in words[1:])
    if kind % 3 == 0:
        words.insert(draw.randint(1, len(words)), draw.choice([str(draw.randrange(10 ** draw.randint(1, 6))), f"v{draw.randint(1, 9)}", f"{draw.randint(1990, 2030)}-{draw.randint(1, 12):02}-{draw.randint(1, 28):02}"]))
    return draw.choice(["", "", "_", "-", "/"]).join(words)


def labelled_samples(spark: SparkSession, size: int = SAMPLES, seed: int = 1) -> DataFrame:
    """``size`` random keys (``secret``) and as many ordinary strings, in the column ``sample``."""
    draw = random.Random(seed)
    rows = [(make(draw), secret) for make, secret in ((random_key, True), (ordinary_string, False)) for _ in range(size)]
    return spark.createDataFrame(rows, "sample string, secret boolean")
