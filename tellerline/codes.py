"""Outcome codes. Invalid requests get an error code and a reason instead of failing the job."""

OK = 0
INVALID = -1

SOURCE_MISSING = -20001
TARGET_MISSING = -20002
INSUFFICIENT_FUNDS = -20003
NO_RATE = -20004

ACCOUNT_NOT_ADDED = -20010
ACCOUNT_NOT_UPDATED = -20011
ACCOUNT_NOT_DELETED = -20012
CLIENT_NOT_ADDED = -20013
CLIENT_NOT_UPDATED = -20014
CLIENT_NOT_DELETED = -20015
RATE_NOT_SET = -20016

WRONG_PASSWORD = -20020
UNKNOWN_USER = -20021
WRONG_OLD_PASSWORD = -20022
USER_TAKEN = -20023
