"""Stems of the examples that the algorithm was published with, and of words that test its conditions."""

from pyspark.sql import functions as F

from loom.functions.stems import english_stem

KNOWN = """
caresses caress ponies poni ties ti caress caress cats cat feed feed agreed agre plastered plaster bled bled
motoring motor sing sing conflated conflat troubled troubl sized size hopping hop tanned tan falling fall
hissing hiss fizzed fizz failing fail filing file happy happi sky sky relational relat conditional condit
rational ration valenci valenc hesitanci hesit digitizer digit conformabli conform radicalli radic
differentli differ vileli vile analogousli analog vietnamization vietnam predication predic operator oper
feudalism feudal decisiveness decis hopefulness hope callousness callous formaliti formal sensitiviti sensit
sensibiliti sensibl triplicate triplic formative form formalize formal electriciti electr electrical electr
hopeful hope goodness good revival reviv allowance allow inference infer airliner airlin gyroscopic gyroscop
adjustable adjust defensible defens irritant irrit replacement replac adjustment adjust dependent depend
adoption adopt homologou homolog communism commun activate activ angulariti angular homologous homolog
effective effect bowdlerize bowdler probate probat rate rate cease ceas controll control roll roll
generalizations gener oscillators oscil enjoy enjoi toys toi syzygy syzygi yes ye dying dy is is a a
été été naïve naïve singing sing beds bed element element say sai bleed bleed
""".split()


def test_known_stems(spark):
    rows = list(zip(KNOWN[::2], KNOWN[1::2]))
    table = spark.createDataFrame(rows, "word string, stem string")
    got = table.withColumn("got", english_stem(F.col("word"))).where("got <> stem").collect()
    assert [(r["word"], r["stem"], r["got"]) for r in got] == []


def test_null_and_odd_words(spark):
    rows = [(None,), ("",), ("ings",), ("yyyyy",), ("s" * 5000,)]
    got = spark.createDataFrame(rows, "word string").select(english_stem(F.col("word"))).collect()
    assert [r[0] for r in got][:3] == [None, "", "ing"]
