"""Status, willingness and bucket labels as the reports print them."""

# Classifier status categories.
STUDYING = "Known - Studying"
NOT_STUDYING = "Known - Not Studying / Dropout"
GARBAGE = "Garbage / No Info (khanapurti)"
UNCLEAR = "Unclear/Other (needs manual review)"

# Classifier willingness categories and the death flag.
UNWILLING = "Unwilling - Does Not Want to Study"
WILLING = "Willing (economic/external reason or unspecified)"
DEATH_REPORTED = "Death Reported"

# Reconciled-sheet willingness label (capital E, as the sheet prints it).
WILLING_SHEET = "Willing (Economic/External reason or unspecified)"

# Reporting status (fact table): long and short labels.
DEATH_CASE = "Death Case"
UNCLEAR_SHORT = "Unclear"
B_STUDYING = "Studying"
B_NOT_STUDYING = "Not Studying"
B_UNCLEAR = "Unclear"
B_DECEASED = "Deceased"

DEATH_REASON = "Death (Student/Family Member)"
YET_TO_BE_CONTACTED = "Yet to be Contacted"
