"""Default vocabularies that the CLI uses for training unless overridden."""

from blotterflow.models.vocabularies import Vocabularies

# The offence categories, weekdays and police districts of the public incident reports that the
# wire format was designed for, each in code order. Weekday and district codes serve as numeric
# features, so the order is part of the model.
DEFAULT_VOCABULARIES = Vocabularies(
    category=(
        "FRAUD",
        "SUICIDE",
        "SEX OFFENSES FORCIBLE",
        "LIQUOR LAWS",
        "SECONDARY CODES",
        "FAMILY OFFENSES",
        "MISSING PERSON",
        "OTHER OFFENSES",
        "DRIVING UNDER THE INFLUENCE",
        "WARRANTS",
        "ARSON",
        "SEX OFFENSES NON FORCIBLE",
        "FORGERY/COUNTERFEITING",
        "GAMBLING",
        "BRIBERY",
        "ASSAULT",
        "DRUNKENNESS",
        "EXTORTION",
        "TREA",
        "WEAPON LAWS",
        "LOITERING",
        "SUSPICIOUS OCC",
        "ROBBERY",
        "PROSTITUTION",
        "EMBEZZLEMENT",
        "BAD CHECKS",
        "DISORDERLY CONDUCT",
        "RUNAWAY",
        "RECOVERED VEHICLE",
        "VANDALISM",
        "DRUG/NARCOTIC",
        "PORNOGRAPHY/OBSCENE MAT",
        "TRESPASS",
        "VEHICLE THEFT",
        "NON-CRIMINAL",
        "STOLEN PROPERTY",
        "LARCENY/THEFT",
        "KIDNAPPING",
        "BURGLARY",
    ),
    weekday=(
        "Wednesday",
        "Tuesday",
        "Friday",
        "Thursday",
        "Saturday",
        "Monday",
        "Sunday",
    ),
    district=(
        "MISSION",
        "BAYVIEW",
        "CENTRAL",
        "TARAVAL",
        "TENDERLOIN",
        "INGLESIDE",
        "PARK",
        "SOUTHERN",
        "RICHMOND",
        "NORTHERN",
    ),
)
