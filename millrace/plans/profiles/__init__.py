"""Social network profiles: assembly from crawler dumps and age prediction from user text."""
