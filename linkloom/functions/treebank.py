"""Penn Treebank sentence splitting and tokenisation, for trainers that expect this format.

Abbreviations, initials, numbers, ordinals, URLs and email addresses are kept as single tokens. Clitics and fused
words are split (``do n't``, ``dar -lhe -ia``, ``can not``), quotes are normalised to opening and closing forms,
and brackets are escaped. A sentence-final abbreviation is followed by a separate full stop token.
Braces are not escaped because they delimit tagged names.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    lit,
    regexp_replace,
    replace,
    transform,
    trim,
)

from linkloom.functions.links import tag_names
from linkloom.functions.sentences import SentenceRules
from linkloom.functions.strings import any_of, regexp_find_all, recode
from linkloom.functions.tokens import BRACKET_NAMES, WORD_CHARACTER

# Portuguese and English abbreviations, in three groups: non-breaking prefixes, those recognised only before a
# number, and those that may end a sentence.
TITLES = (
    "Av Capt Cel Col Dep Dr Dra Drs Eng Exa Exma Exmo Ft Gen Gov Lt Mr Mrs Ms Mt Pe Prof Profa Rev Sen Sgt Sr Sra Srs "
    "Srta St Sta Sto aprox av cf dr dra e.g eng i.e p.ex prof sr sra vs"
).split()
NUMBER_ABBREVIATIONS = (
    "art arts c ca cap ed fig fl n no nr núm p pp pág págs séc tel v vol vols "
    "jan feb fev mar apr abr jun jul aug ago sep sept set oct out nov dec dez"
).split()
CLOSING_ABBREVIATIONS = (
    "Bros Cia Co Corp Inc Jr Ltd Ltda Ph.D a.C a.m al d.C etc hab p.m".split()
)

# Words that signal a new sentence when they follow an initial or acronym.
SENTENCE_STARTERS = (
    "A Ao Após As Assim Com Como Depois Desde Durante Ela Elas Ele Eles Em Era Essa Esse Esta Este Foi Hoje Já Mas "
    "Na Nas No Nos Não O Os Para Por Quando Se Seu Sua Também Um Uma "
    "After An But He However In It She That The Then There They This We When"
).split()

# Portuguese pronouns that attach to a verb with a hyphen, and the tense endings that may follow them.
ENCLITICS = "a as la las lha lhas lhe lhes lho lhos lo los me na nas no nos o os se te vos".split()
TENSE_ENDINGS = "ei eis emos ia iam ias á ás ão íamos íeis".split()

# English contraction suffixes that follow an apostrophe, and fused words that are split into two tokens.
CONTRACTIONS = "d ll m re s ve".split()
FUSED_WORDS = (
    ("can", "not"),
    ("gim", "me"),
    ("gon", "na"),
    ("got", "ta"),
    ("lem", "me"),
    ("wan", "na"),
)

_TOKEN_REPLACEMENTS = {
    **{bracket: name for name, bracket in BRACKET_NAMES.items() if bracket not in "{}"},
    **dict.fromkeys("“„«", "``"),
    **dict.fromkeys('"”»', "''"),
    **dict.fromkeys("–—", "--"),
    "‘": "`",
    "…": "...",
}

_WORD_START = rf"(?<!{WORD_CHARACTER})"
_WORD_END = rf"(?![-']?{WORD_CHARACTER})"
_PRONOUN = f"-{any_of(ENCLITICS)}"
_ENDING = f"-{any_of(TENSE_ENDINGS)}"
_CONTRACTION = f"'{any_of(CONTRACTIONS)}"
_CLITIC = (
    rf"(?=[-'nN])(?iu:{_PRONOUN}(?=(?:{_PRONOUN})?(?:{_ENDING})?{_WORD_END})"
    rf"|(?:(?=-)(?<={_PRONOUN}){_ENDING}|{_CONTRACTION}|n't)(?=(?:{_CONTRACTION})?{_WORD_END}))"
)
_NUMBERED = rf"(?iu:{any_of(NUMBER_ABBREVIATIONS)})\."
_NUMBER = rf"(?:\d|(?<!(?:no|out|ago|set)\. )[IVXLC]++{_WORD_END})"
_TOKEN = "|".join(
    (
        r"(?:https?://|ftp://|www\.)[^ ]*[^ .,;:!?)\"”»]",
        rf"{WORD_CHARACTER}[\p{{L}}\w.+-]{{0,63}}+@[\p{{L}}\d-]++(?:\.[\p{{L}}\d-]++)++",
        r"(?:\d++|[nN])\.[ºª°]s?",
        rf"(?=\p{{L}}{{1,5}}+\.)(?:(?:\p{{L}}\.){{2,}}+|{any_of(TITLES + CLOSING_ABBREVIATIONS)}\.|\p{{Lu}}\."
        rf"|{_NUMBERED}(?= ?{_NUMBER}))(?!\.\.)",
        r"(?<![^ (])[-+]\d++(?:[.,]\d++)*+|\d+(?:[.,:/]\d+)++|[A-Z]{1,3}\$|°[CF](?!\p{L})",
        rf"(?<={WORD_CHARACTER}){_CLITIC}",
        rf"\p{{L}}+(?=(?i:n't){_WORD_END})",
        *(rf"(?i:{first}(?={second}{_WORD_END}))" for first, second in FUSED_WORDS),
        rf"{WORD_CHARACTER}+(?:(?!{_CLITIC})[-'&]{WORD_CHARACTER}+)*+",
        r"\.{3,}|[!?]+|--+|[^ ]",
    )
)

# A space after ., ! or ? and any closing punctuation is a sentence boundary, unless a continuation pattern matches.
_CLOSING = rf"{_WORD_START}{any_of(CLOSING_ABBREVIATIONS)}\. "
_CONTINUATIONS = (
    r"\p{Ll}",
    rf"(?<={_WORD_START}{any_of(TITLES)}\. )",
    rf"(?<={_WORD_START}{_NUMBERED} ){_NUMBER}",
    rf"(?<={_CLOSING})[^\p{{Lu}}{{\"“«]",
    rf"(?<={_WORD_START}\p{{Lu}}\. |\.\p{{L}}\. )(?<!{_CLOSING})(?!{any_of(SENTENCE_STARTERS)}[ ,])",
)
_SENTENCE_BREAK = rf" (?<=[.!?…][\"'”’»)\]]{{0,3}} )(?!{'|'.join(_CONTINUATIONS)})"


def treebank_tokens(text: Column, kept_whole: str | None = None) -> Column:
    """Tokenise text using Treebank conventions. Matches of the regex ``kept_whole`` are kept as single tokens."""
    # A straight quote is an opening quote if it follows a space or bracket and is directly followed by text.
    left_boundary = r"(?<![^ (\[{])"
    normalised = regexp_replace(
        replace(text, lit("’"), lit("'")), rf'{left_boundary}"(?=[^ ]| \{{)', "“"
    )
    normalised = regexp_replace(normalised, rf"{left_boundary}'(?=\p{{L}}++(?!_))", "‘")
    tokens = regexp_find_all(
        normalised, _TOKEN if kept_whole is None else f"{kept_whole}|{_TOKEN}"
    )
    return transform(tokens, lambda token: recode(token, _TOKEN_REPLACEMENTS, token))


class TreebankRules(SentenceRules):
    def tag(self, annotated_text: Column) -> Column:
        return tag_names(annotated_text, self.classes, treebank_tokens)

    def split(self, text: Column) -> Column:
        return F.filter(
            F.split(text, _SENTENCE_BREAK),
            lambda raw_sentence: trim(raw_sentence) != "",
        )

    def tokenise(self, raw_sentence: Column) -> Column:
        tagged_token_pattern = rf"(?<![^ {{])[^ {{}}]+{self.suffix}(?=[ }}])"
        sentence = array_join(treebank_tokens(raw_sentence, tagged_token_pattern), " ")
        # Split the final full stop from a single capital ("Pedro I."), but duplicate it after an abbreviation.
        return regexp_replace(
            sentence, r"\.\z(?<=(?<![^ ])\p{Lu}\.)|(\.)\z(?<=\p{L}\.)", "$1 ."
        )
