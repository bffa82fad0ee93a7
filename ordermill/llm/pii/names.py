"""Common names by script and gender, plus letters and suffixes for generating synthetic names."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

FEMALE, MALE = "female", "male"


@dataclass(frozen=True)
class NamePool:
    """Name data for one script. Lists of names and given-name endings are space-separated.

    ``female_endings`` and ``male_endings`` usually indicate a given name's gender; synthetic names
    use the first ending. ``family_endings`` holds (male, female) pairs where the forms differ.
    """

    female: str
    male: str
    family: str
    consonants: str
    vowels: str
    female_endings: str
    male_endings: str
    family_endings: tuple[tuple[str, str], ...] = ()

    def given_names(self, gender: str) -> list[str]:
        return (self.female if gender == FEMALE else self.male).split()

    def endings(self, gender: str) -> tuple[str, ...]:
        return tuple(
            (self.female_endings if gender == FEMALE else self.male_endings).split()
        )


NAME_POOLS = {
    "LATIN": NamePool(
        female="alice anna camille carmen claire elena elizabeth emily emma greta hannah isabel "
        "jane jennifer julia laura linda lucía maria marie mary olivia sarah sofía susan",
        male="andreas antonio carlos daniel david george hans henry jacques james javier john "
        "josé joseph juan louis lukas michael paul peter pierre richard robert thomas william",
        family="becker bernard brown davis dubois fernández fischer garcía johnson jones lópez "
        "martin miller moreau müller petit rossi sánchez schmidt smith taylor weber wilson",
        consonants="bdfgklmnprstv",
        vowels="aeiou",
        female_endings="na a elle ette ine",
        male_endings="no o ald ard bert us",
    ),
    "CYRILLIC": NamePool(
        female="анна екатерина елена ирина мария наталья ольга светлана татьяна юлия",
        male="александр алексей андрей владимир дмитрий иван михаил николай павел сергей",
        family="волков иванов козлов кузнецов морозов новиков петров попов смирнов соколов",
        consonants="бвгдзклмнпрст",
        vowels="аеиоу",
        female_endings="на а я",
        male_endings="н б в г д й л м п р с т",
        family_endings=(("ов", "ова"), ("ев", "ева"), ("ин", "ина"), ("ский", "ская")),
    ),
    "GREEK": NamePool(
        female="αθηνά βασιλική δήμητρα ειρήνη ελένη κατερίνα μαρία σοφία",
        male="ανδρέας γιάννης γιώργος δημήτρης κώστας νίκος πέτρος χρήστος",
        family="αθανασίου αντωνίου βασιλείου γεωργίου δημητρίου ιωάννου νικολάου οικονόμου",
        consonants="βγδκλμνπρτφχ",
        vowels="αειου",
        female_endings="νη α ά η ή ω ώ",
        male_endings="νος ς",
    ),
}

# Honorifics, grouped by the gender they indicate.
_TITLES_BY_GENDER = {
    FEMALE: "Mrs Ms Miss Frau Mme Mlle Madame Sra Señora Signora Госпожа госпожа Κυρία κυρία",
    MALE: "Mr Herr Monsieur Sr Señor Signor Господин господин Κύριος κύριος",
    None: "Dr Prof",
}
GENDER_BY_TITLE = {
    title: gender
    for gender, titles in _TITLES_BY_GENDER.items()
    for title in titles.split()
}

# Self-introduction phrases that precede a name.
INTRODUCTIONS = (
    "my name is",
    "mein Name ist",
    "ich heiße",
    "je m'appelle",
    "me llamo",
    "mi nombre es",
    "меня зовут",
    "με λένε",
)

GENDER_BY_NAME = {
    name: gender
    for pool in NAME_POOLS.values()
    for gender, names in ((FEMALE, pool.female), (MALE, pool.male))
    for name in names.split()
}


def get_unicode_script(letter: str) -> str:
    return unicodedata.name(letter, "").partition(" ")[0]


def infer_gender(given_name: str) -> str | None:
    """Infer a lower-case given name's gender by lookup, then by suffix. Return None if unknown."""
    pool = NAME_POOLS.get(get_unicode_script(given_name[0]))
    suffix_matches = (
        g for g in (FEMALE, MALE) if pool and given_name.endswith(pool.endings(g))
    )
    return GENDER_BY_NAME.get(given_name) or next(suffix_matches, None)


def split_family_name(name: str) -> tuple[str, bool]:
    """Return the male form of a lower-case family name and whether ``name`` was the female form."""
    pool = NAME_POOLS.get(get_unicode_script(name[0]))
    for male_suffix, female_suffix in pool.family_endings if pool else ():
        if name.endswith(female_suffix):
            return name.removesuffix(female_suffix) + male_suffix, True
    return name, False


def female_family_name(name: str) -> str:
    for male_suffix, female_suffix in NAME_POOLS[
        get_unicode_script(name[0])
    ].family_endings:
        if name.endswith(male_suffix):
            return name.removesuffix(male_suffix) + female_suffix
    return name
