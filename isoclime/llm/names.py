"""Common given names and titles, plus the letters and suffixes used to generate names in each script."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Script:
    """Name data for a writing system. `gendered_endings` are surname suffixes that indicate gender."""

    pattern: str
    consonants: str
    vowels: str
    female_names: list[str]
    male_names: list[str]
    female_ending: str
    male_ending: str
    surname_ending: str
    gendered_endings: list[str]


# Names that are also common words or places, such as Mark, Rose or Victoria, are excluded.
LATIN = Script(
    pattern=r"\p{L}",
    consonants="bdfghklmnprstvz",
    vowels="aeiou",
    female_names="""
        Aisha Alice Amanda Amelia Anna Barbara Camille Carmen Catherine Chiara Claire Claudia Deborah Elena Elizabeth
        Emily Emma Fatima Francesca Giulia Hannah Helen Ingrid Isabel Jane Jennifer Jessica Julia Karen Katarzyna Laura
        Linda Lisa Lucía Margaret Maria Marie María Mary Michelle Monika Nancy Nathalie Olivia Patricia Priya Rachel
        Rebecca Sabine Sandra Sarah Sophie Susan Ursula
    """.split(),
    male_names="""
        Ahmed Alejandro Andreas Andrew Anthony Bob Brian Carlos Charles Christopher Daniel David Edward François George
        Giovanni Giuseppe Hans Henry Jacques James Javier John Joseph José Juan Jürgen Kevin Klaus Luis Marco Matthew
        Michael Miguel Mohammed Nicolas Oliver Omar Pablo Paul Peter Philippe Pierre Piotr Rahul Richard Robert Samuel
        Stefan Stephen Thomas Timothy William Wolfgang
    """.split(),
    female_ending="lina",
    male_ending="rick",
    surname_ending="son",
    gendered_endings="ová ska ski ova eva ov ev".split(),
)
CYRILLIC = Script(
    pattern=r"\p{IsCyrillic}",
    consonants="бвгдзклмнпрстф",
    vowels="аеиоу",
    female_names="""
        Анастасия Анна Валентина Галина Дарья Екатерина Елена Ирина Ксения Людмила Марина Мария Наталья Ольга Светлана
        Татьяна Юлия
    """.split(),
    male_names="""
        Александр Алексей Андрей Борис Василий Виктор Дмитрий Евгений Иван Игорь Максим Михаил Николай Олег Павел Сергей
        Юрий
    """.split(),
    female_ending="лина",
    male_ending="слав",
    surname_ending="нко",
    gendered_endings="ская ский ова ева ина ов ев ин".split(),
)
GREEK = Script(
    pattern=r"\p{IsGreek}",
    consonants="βγδζθκλμνπρστφχ",
    vowels="αεηιο",
    female_names="Αγγελική Αικατερίνη Άννα Βασιλική Δήμητρα Ελένη Ευαγγελία Ιωάννα Κωνσταντίνα Μαρία Χριστίνα".split(),
    male_names="Αθανάσιος Βασίλειος Γεώργιος Γιάννης Γιώργος Δημήτρης Ιωάννης Κώστας Νίκος Παναγιώτης Χρήστος".split(),
    female_ending="λίνα",
    male_ending="νίκος",
    surname_ending="ρέλ",
    gendered_endings="ου ος ης ας η α".split(),
)
# Latin is the fallback for letters of any other script, so it must come last.
SCRIPTS = (CYRILLIC, GREEK, LATIN)

FEMALE_NAMES = [name for script in SCRIPTS for name in script.female_names]
MALE_NAMES = [name for script in SCRIPTS for name in script.male_names]

FEMALE_TITLES = "Mrs Ms Miss Frau Mme Madame Sra Señora Госпожа Κυρία".split()
MALE_TITLES = "Mr Sir Herr Monsieur Sr Señor Господин Κύριος".split()
TITLES = [*FEMALE_TITLES, *MALE_TITLES, "Dr", "Prof"]
