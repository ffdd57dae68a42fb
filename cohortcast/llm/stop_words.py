"""Stop word lists: the most common function words in English, German, French and Spanish."""

ENGLISH_STOP_WORDS = """a about all an and are as at be been but by can for from had has have he her his if in is it its not of on
or she that the their there they this to was we were which will with would you"""
GERMAN_STOP_WORDS = """aber als auch auf aus bei das dass dem den der des die ein eine einer er es für hat ich im in ist mit nach
nicht sich sie sind und von war wie wird zu"""
FRENCH_STOP_WORDS = """à au aux avec ce dans de des du elle en est et il je la le les mais ne nous ou par pas plus pour que qui se
son sont sur un une vous"""
SPANISH_STOP_WORDS = """al como con de del el en es esta la las lo los más no o para pero por que se sin su sus un una y"""

STOP_WORDS = frozenset(
    f"{ENGLISH_STOP_WORDS} {GERMAN_STOP_WORDS} {FRENCH_STOP_WORDS} {SPANISH_STOP_WORDS}".split()
)
