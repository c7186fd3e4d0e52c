"""Invented snippets that show which numbers and addresses are personal and which are not.

All names, numbers and addresses are made up from random digits; none was taken
from real data.
"""

from __future__ import annotations

import random

# Numbers and addresses by what they are. # is a digit from 0 to 9, & a digit from 1 to 9, @ a small letter, % a number
# of 16 digits with a right check digit, ~ one with a wrong one, * a bank account with right check digits, ^ one with wrong ones.
PHONE = ["(&##) ###-####", "&##-###-####", "0## #### ####", "&## ### ####", "&##.###.####", "0### #######", "0# ## ## ## ##", "6## ### ###", "0##########", "0### ### ####", "0## ######"]
IDENTITY = ["###-##-####", "#########", "##-#######", "########", "## ### ####", "##########", "##-###-####"]
BIRTH = ["0&/1&/19##", "1&.0&.19##", "19##-0&-1&", "1&/0&/20##", "&/&/19##", "0&.1&.19##"]
BANK = ["##########", "########", "##-##-## ########"]
OTHER = ["###.###", "20##-0&-1&", "1&.0&.20##", "0&/1&/20##", "### ### ###", "&##-###", "1&##-1&##", "##-## ##-##", "&.&.&.&.&", "###/###/###", "1&.30-1&.45", "############", "##.#### #.####"]
# Words before each of them. A snippet is made of every pair.
PERSONAL = [
    (["call me on", "phone:", "Tel.", "her mobile is", "fax", "Telefon", "téléphone", "mi teléfono es el", "his cell:", "whatsapp", "ring us on", "dial", "reach me at"], PHONE),
    (["SSN", "social security number", "passport number", "national id", "Ausweis", "her tax id is", "id card", "driver's license", "pasaporte"], IDENTITY),
    (["born", "date of birth", "dob:", "geboren am", "née le", "nacida el", "my birthday is"], BIRTH),
    (["bank account number", "Konto", "my account is", "transfer it to account", "compte"], BANK),
    (["IBAN", "pay to", "and", "the", "is", "Konto", "with", "see"], ["*"]),
    (["card", "and", "the", "with", "is"], ["%"]),
    (["write to", "mail", "ask", "or"], ["kim (at) mail# (dot) example (dot) com", "lee#[at]example.org", "ana.&# [at] example [dot] net", "bo&@ (at) example.com"]),
]
ORDINARY = [
    (["order number", "invoice", "item", "part no.", "ticket", "serial", "code", "row", "model", "reference", "tracking number"], [*PHONE, *IDENTITY, *OTHER, "^"]),
    (["the", "with", "about", "und", "de", "el", "at the end", "was", "in", "costs", "distance", "released on"], [*OTHER, "#########", "##########", "########", "^"]),
    (["call number", "call at", "the phone costs", "text", "account for", "passport office", "mobile version", "bank holiday"], OTHER),
    (["ISBN", "the book"], ["978-#-##-######-#"]),
    (["and", "row", "the", "with", "card"], ["~"]),
    (["IBAN", "pay to", "Konto", "account"], ["^"]),
    (["meet", "look", "it was"], ["at noon [at] the. station", "(at) example. nothing", "(at) best. fine"]),
]


def card_number(draw: random.Random, right: bool) -> str:
    """16 random digits of which the last is the Luhn check digit, or another one."""
    digits = [draw.randrange(10) for _ in range(15)]
    check = -sum(d if i % 2 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10
    return "".join(map(str, digits)) + str(check if right else (check + draw.randrange(1, 10)) % 10)


def bank_account(draw: random.Random, right: bool) -> str:
    """An international account number with its two check digits, or others, in one piece or in groups of four."""
    letters = lambda n: "".join(draw.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ", k=n))
    country, own = letters(2), letters(draw.choice([0, 0, 4])) + "".join(draw.choices("0123456789", k=draw.randrange(12, 21)))
    check = 98 - int("".join(str(int(c, 36)) for c in f"{own}{country}00")) % 97
    number = f"{country}{check if right else (check + draw.randrange(1, 90)) % 97:02d}{own}"
    return number if draw.random() < 0.5 else " ".join(number[i : i + 4] for i in range(0, len(number), 4))


def snippets(copies: int = 3, seed: int = 11) -> list[tuple[str, int, bool]]:
    """``copies`` fillings of every pair: the text, 1 if it is personal and 0 if not, and whether it is kept apart.

    Of the words before a number, every fourth is only in snippets kept apart,
    so these show how well new wording is told.
    """
    draw = random.Random(seed)
    fill = {
        "#": lambda: draw.choice("0123456789"), "&": lambda: draw.choice("123456789"), "@": lambda: draw.choice("abcdefghijklmnopqrstuvwxyz"),
        "%": lambda: card_number(draw, True), "~": lambda: card_number(draw, False),
        "*": lambda: bank_account(draw, True), "^": lambda: bank_account(draw, False),
    }
    around = ["", "The note said: ", "Contact. ", "a few words more, ", "See below; "]
    behind = ["", ".", " and more", ", thanks", " for now."]
    return [
        (f"{draw.choice(around)}{words} {''.join(fill[c]() if c in fill else c for c in form)}{draw.choice(behind)}", personal, i % 4 == 3)
        for _ in range(copies)
        for personal, pairs in ((1, PERSONAL), (0, ORDINARY))
        for before, forms in pairs
        for i, words in enumerate(before)
        for form in forms
    ]
