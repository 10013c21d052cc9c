"""The most common function words of English, German, French and Spanish."""

ENGLISH = """a an and are as at be been but by can did do for from had has have he in is it not of on or she that the
there they this to was we were which will with would you"""

GERMAN = """als auch auf aus bei das dass dem den der des die ein eine einen einer es für hat ich im ist mit nach nicht
oder sich sie sind und von war wird zu"""

FRENCH = """au aux avec ce dans de des du elle en est et il je la le les mais ne nous par pas pour que qui sont sur un
une vous"""

SPANISH = """al como con de del el en es esta la las lo los más no para pero por que se son su un una y"""

STOP_WORDS = frozenset(f"{ENGLISH} {GERMAN} {FRENCH} {SPANISH}".split())
