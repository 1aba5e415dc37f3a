from mailsieve.operators.lemmatize import lemmatize_words
from mailsieve.operators.stem import stem_words

PORTER_EXAMPLES = {
    "caresses": "caress", "ponies": "poni", "ties": "tie", "caress": "caress", "cats": "cat", "feed": "feed",
    "agreed": "agre", "plastered": "plaster", "bled": "bled", "motoring": "motor", "sing": "sing",
    "conflated": "conflat", "troubled": "troubl", "sized": "size", "hopping": "hop", "tanned": "tan",
    "falling": "fall", "hissing": "hiss", "fizzed": "fizz", "failing": "fail", "filing": "file", "happy": "happi",
    "relational": "relat", "conditional": "condit", "rational": "ration", "digitizer": "digit",
    "vietnamization": "vietnam", "predication": "predic", "operator": "oper", "feudalism": "feudal",
    "decisiveness": "decis", "hopefulness": "hope", "callousness": "callous", "formaliti": "formal",
    "sensitiviti": "sensit", "sensibiliti": "sensibl", "triplicate": "triplic", "formative": "form",
    "formalize": "formal", "electriciti": "electr", "electrical": "electr", "hopeful": "hope",
    "goodness": "good", "revival": "reviv", "allowance": "allow", "inference": "infer", "airliner": "airlin",
    "gyroscopic": "gyroscop", "adjustable": "adjust", "defensible": "defens", "irritant": "irrit",
    "replacement": "replac", "adjustment": "adjust", "dependent": "depend", "adoption": "adopt",
    "communism": "commun", "activate": "activ", "angulariti": "angular", "homologous": "homolog",
    "effective": "effect", "bowdlerize": "bowdler", "probate": "probat", "rate": "rate", "cease": "ceas",
    "controll": "control", "roll": "roll", "generalizations": "gener", "oscillators": "oscil",
    "dies": "die", "dying": "die", "skies": "sky", "sky": "sky", "be": "be", "a": "a",
    "use": "use", "age": "age", "ice": "ice", "geology": "geolog", "conditionally": "condit",
}


def test_porter_examples(spark):
    df = spark.createDataFrame([(w,) for w in PORTER_EXAMPLES], "word string")
    got = {r.word: r.stem for r in stem_words(df).collect()}
    assert got == PORTER_EXAMPLES


def test_lemmatize_rules(spark):
    # Made-up word lists for the test.
    lexicon = spark.createDataFrame([(w,) for w in ["box", "church", "leaf", "man", "city", "bus", "glass ", "Wolf", "mouse", "goose"]], "lemma string")
    irregular = spark.createDataFrame([("mice", "mouse"), ("geese", "goose"), ("geese", "goose")], "form string, lemma string")
    words = ["boxes", "churches", "leaves", "men", "cities", "buses", "glasses", "wolves", "mice", "geese", "box", "xyzs", "s"]
    got = {r.word: r.lemma for r in lemmatize_words(spark.createDataFrame([(w,) for w in words], "word string"), lexicon, irregular).collect()}
    assert got == {
        "boxes": "box", "churches": "church", "leaves": "leaf", "men": "man", "cities": "city", "buses": "bus",
        "glasses": "glass", "wolves": "wolf", "mice": "mouse", "geese": "goose", "box": "box", "xyzs": "xyzs", "s": "s",
    }
