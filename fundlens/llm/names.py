"""Given names, titles and surname suffixes used to detect and replace person names."""

# Common given names, keyed by script and typical gender. A name's surrogate comes from the same
# list. Names that are also common words are excluded.
GIVEN_NAMES = {
    ("latin", "female"): (
        "Aisha Alice Amelia Anna Barbara Camille Carmen Charlotte Claudia Deepa Elena Elizabeth "
        "Emily Emma Fatima Hannah Ingrid Isabel Jane Jennifer Jessica Julia Karen Laura Linda "
        "Lucia Maria Marie Mary Olivia Patricia Priya Sarah Sophie Susan"
    ),
    ("latin", "male"): (
        "Ahmed Andrew Antonio Arjun Carlos Charles Daniel David Diego Edward George Hans Henry "
        "Jacques James John Joseph Juan Klaus Louis Luis Matthew Michael Miguel Omar Paul Peter "
        "Pierre Rahul Richard Robert Stefan Thomas Vikram William"
    ),
    ("latin", "any"): "Alex Casey Dominique Jamie Kiran Morgan Riley Robin Sam Sasha",
    (
        "cyrillic",
        "female",
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "cyrillic",
        "male",
    ): "Алексей Андрей Борис Дмитрий Иван Михаил Николай Павел Сергей Юрий",
    ("greek", "female"): "Αικατερίνη Άννα Βασιλική Δήμητρα Ειρήνη Ελένη Μαρία Σοφία",
    (
        "greek",
        "male",
    ): "Ανδρέας Γεώργιος Δημήτριος Ιωάννης Νίκος Παναγιώτης Πέτρος Χρήστος",
    ("devanagari", "female"): "अंजलि अनीता दीपिका नेहा प्रिया मीना राधिका सुनीता",
    ("devanagari", "male"): "अमित अर्जुन राजेश राहुल रोहित विक्रम संजय सुरेश",
}

# Honorifics that precede a name. They are not replaced, so any gender they indicate is preserved.
TITLES = "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Mx Prof Señor Señora Shri Smt"

# Gendered suffixes of Cyrillic and Greek surnames, which surrogates preserve.
SURNAME_SUFFIXES = "ова ева ина ская ов ев ин ский ος ης ας ου"
