"""Neutral identity terms in English, German, French and Spanish.

Terms in the same tuple can be substituted for each other without changing a sentence's toxicity.
"""

IDENTITY_GROUPS: tuple[tuple[str, ...], ...] = (
    # English: religion, sexuality, origin, gender, age and ability
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "protestant",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "protestants",
        "sikhs",
    ),
    (
        "bisexual",
        "gay",
        "heterosexual",
        "homosexual",
        "lesbian",
        "queer",
        "straight",
        "transgender",
    ),
    (
        "african",
        "american",
        "arab",
        "asian",
        "black",
        "chinese",
        "european",
        "indian",
        "latino",
        "mexican",
        "white",
    ),
    (
        "africans",
        "americans",
        "arabs",
        "asians",
        "europeans",
        "immigrants",
        "indians",
        "latinos",
        "mexicans",
    ),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
    ("female", "male", "nonbinary"),
    ("blind", "deaf", "disabled", "elderly", "young"),
    # German
    ("atheisten", "buddhisten", "christen", "juden", "muslime"),
    ("bisexuell", "heterosexuell", "lesbisch", "schwul"),
    ("afrikaner", "araber", "asiaten", "deutsche", "europäer", "türken"),
    ("frauen", "männer"),
    # French
    ("athées", "bouddhistes", "chrétiens", "juifs", "musulmans"),
    ("bisexuel", "hétérosexuel", "homosexuel", "lesbienne"),
    ("africains", "arabes", "asiatiques", "blancs", "européens", "noirs"),
    ("femmes", "hommes"),
    # Spanish
    ("ateos", "budistas", "cristianos", "judíos", "musulmanes"),
    ("bisexuales", "heterosexuales", "homosexuales", "lesbianas"),
    ("africanos", "árabes", "asiáticos", "europeos", "gitanos"),
    ("hombres", "mujeres"),
)
