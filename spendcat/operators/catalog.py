"""The default category rules, as data, in application order.

A higher number wins: when several rules match a row, the last one decides
all three levels. The code lists, industry codes, keywords and labels must
stay exactly as written; spaces inside keywords count (``"ENVI "``).
"""

from __future__ import annotations

from spendcat.operators.rules import Rule
from spendcat.schema import DESCRIPTION, EXCLUDED, VENDOR

# Keyword list for law enforcement gear (R09).
GEAR_KEYWORDS = (
    "EAR PLUGS", "TACTICAL GEAR", "PISTOL HOLDER", "HOLSTER", "VISION", "BREATHALYZER", "KNIFE",
    "KNIVES", "GOGGLE", "LASER", "SIGHT", "BINOCULAR", "BATON", "RESTRAINT", "HANDCUFF",
)

# Keyword list for farm and agricultural purchases and vendors (R13, R14), with its
# repeats ("LANDSCAPE", "SWINE", "VEG", "CATTLE") as written; repeats are searched once.
FARM_KEYWORDS = (
    "LAB", "FARM", "AGRI", "SEED", "F EST", "GARDEN", "NURSERY", "BIO", "NURSERIES", "AQUA",
    "GENETICS", "FOLIAGE", "SWINE", "RESEARCH", "LANDSCAPE", "H TICULT", "CATTLE", "BRUSH", "RANCH",
    "AVI", "API", "VEG", "ARB", "C N", "WHEAT", "SCIEN", "FRUIT", "PRODUCE", "FOOD", "FL ", "PLANT",
    "SOD", "GROW", "PALM", "LANDSCAPE", "TIMBER", "HEALTH", "ACRES", "BEES", "P K", "PRIMATE", "SOIL",
    "EXCAV", "CATER", "AGR", "ECO", "DAIRY", "ENVI ", "RAPT ", "MEAT", "GREEN", "MULCH", "FISH", "REEF",
    "LUMBER", "HOME", "LAND", "TREE", "WOOD", "SHRIMP", "MILL", "OIL", "TOOL", "CHIMP", "RECLAM",
    "BISON", "COAL", "GRASS", "SOY", "GROUND", "RODENT", "CHIPS", "MOLASSES", "DIABE", "CALF",
    "POULTRY", "VEG", "BURRO", "SEA LION", "FERAL", "SWIM", "SWINE", "HOG", "JP MINE", "JAGER PRO",
    "CAISSON", "BABOON", "BASIL", "SILAGE", "CATTLE", "BULL", "TRAPS",
)

# Keyword list for other out-of-scope goods (R15), with its repeat ("ELLIPTICAL") as written.
OTHER_KEYWORDS = (
    "SLEEPING BAG", "TREADMILL", "NON-MONETARY AWARDS", "ELLIPTICAL", "ELLIPTICAL", "CROSS TRAINER",
    "FLIGHT HELMETS", "FEL", "LINEN", "DOCK LEVELER", "SWITCH", "FIRE", "WEIGHT EQUIPMENT",
    "POWER TOOLS", "GENERATOR", "TABLET", "ALARM", "PLOTTER", "SHREDDER", "CAR RENTAL", "SNOW REMOVAL",
    "MUSIC PROGRAM", "LAWN MOWER", "CAMELBACK", "BACKPACK", "NON-TRADITIONAL AWARD", "SUNSCREEN",
    "LOTION", "COOLER", "REPELLANT", "SHOWER", "PENS", "PENCILS", "PROMOTIONAL", "NECKLACE",
    "PERSONAL BAGS",
)

# Product and service codes each rule applies to.
HUMAN_CAPITAL_CODES = ("R431",)
TACTICAL_RADIO_CODES = ("6350", "6665", "8465", "8470", "J063", "N063", "S206", "W063")
ARMORED_VEHICLE_CODES = ("V127",)
PROTECTIVE_GEAR_CODES = ("8465", "8470")
PRISON_CODES = (
    "1005", "1010", "1305", "1310", "1330", "1370", "3770", "5660", "6350", "6665", "6710", "6720",
    "8465", "8470", "8710", "8820", "J063", "J088", "K063", "K088", "L063", "N063", "N088", "R430",
    "S206", "S211", "V127", "W063", "W088",
)
DEFENSE_CODES = ("1005", "1010", "1305", "1310", "1330", "1370", "8465", "8470", "V127")
LODGING_CODES = ("V127",)
FARM_CODES = ("3770", "8710", "8820", "J088", "K088", "N088", "W088")
OTHER_CODES = ("8465", "8470")

DEFAULT_RULES: tuple[Rule, ...] = (
    Rule.by_naics("R01", HUMAN_CAPITAL_CODES, ("923130",), level_2="Compensation and Benefits"),
    Rule.by_naics("R02", HUMAN_CAPITAL_CODES, ("561611",), level_2="Employee Relations"),
    Rule.by_naics("R03", HUMAN_CAPITAL_CODES, ("541611", "813930"), level_2="Human Capital Evaluation"),
    Rule.by_naics("R04", HUMAN_CAPITAL_CODES, ("541612",), level_2="Strategy, Policies, and Operations Plan"),
    Rule.by_naics(
        "R05", HUMAN_CAPITAL_CODES, ("561311", "561312", "561320", "561330"), level_2="Talent Acquisition"
    ),
    Rule.by_keywords(
        "R06", TACTICAL_RADIO_CODES, ("RADIO",), DESCRIPTION,
        level_2="Security Systems", level_3="Tactical Communication Equipment",
    ),
    Rule.by_keywords(
        "R07", ARMORED_VEHICLE_CODES, ("PURCHASE",), DESCRIPTION,
        level_2="Protective Apparel and Equipment", level_3="Armored Vehicle Purchase",
    ),
    Rule.by_keywords(
        "R08", PROTECTIVE_GEAR_CODES, ("ARMOR", "PLATE"), DESCRIPTION,
        level_2="Protective Apparel and Equipment", level_3="Body Armor",
    ),
    Rule.by_keywords(
        "R09", PROTECTIVE_GEAR_CODES, GEAR_KEYWORDS, DESCRIPTION,
        level_2="Protective Apparel and Equipment", level_3="Law Enforcement Equipment and Apparel",
    ),
    Rule.by_keywords(
        "R10", PRISON_CODES, ("INMATE", "DETENTION", "PRISON", "FOOD SERVICE", "UNIFORM"), DESCRIPTION,
        level_1=EXCLUDED, level_3="Prison and Detention Supplies",
    ),
    Rule.by_agency("R11", DEFENSE_CODES, level_1=EXCLUDED),
    Rule.by_keywords("R12", LODGING_CODES, ("HOTEL", "MOTEL"), DESCRIPTION, level_1=EXCLUDED),
    Rule.by_keywords("R13", FARM_CODES, FARM_KEYWORDS, VENDOR, level_1=EXCLUDED),
    Rule.by_keywords("R14", FARM_CODES, FARM_KEYWORDS, DESCRIPTION, level_1=EXCLUDED),
    Rule.by_keywords("R15", OTHER_CODES, OTHER_KEYWORDS, DESCRIPTION, level_1=EXCLUDED),
)

# Level-2-only refinement: the tactical radio rule without its level 3.
RADIO_LEVEL2_RULE = Rule.by_keywords(
    "R06L2", TACTICAL_RADIO_CODES, ("RADIO",), DESCRIPTION, level_2="Security Systems"
)


def rules_by_id(rule_ids: tuple[str, ...] | list[str], rules: tuple[Rule, ...] = DEFAULT_RULES) -> tuple[Rule, ...]:
    """The named rules, in catalogue order."""
    wanted = set(rule_ids)
    return tuple(r for r in rules if r.rule_id in wanted)
