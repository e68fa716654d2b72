"""Accounts from posted sign-up forms.

Forms apply in order of arrival.  Each gets the message that the sign-up page
shows, or an account and a session.  Passwords are compared and hashed, but
never written: the decided forms don't carry them, and ``new_users`` reads them
from the requests again for the accepted ones.
"""

from __future__ import annotations

import hashlib
import secrets

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions import http, text, zones
from cadence.operators import accounts, ids, payloads

FIELDS = ["username", "email", "password", "confirm_password", "timezone"]
MISSING = "All fields are required"
MISMATCH = "Passwords do not match"
NAME_TAKEN = "Username already exists"
FAILED = "Failed to create account. Username or email may already exist."
# Cost, block size and parallelism of scrypt: about 16 MB and some 50 ms for each password.
SCRYPT = (1 << 14, 8, 1)


def _json_text(doc: Column, name: str) -> Column:
    """A JSON field as text; numbers as plain decimals."""
    as_text, is_number = payloads.json_field_text(doc, name)
    number = F.try_variant_get(doc, f"$.{name}", "double").cast("string")
    digits = F.coalesce(*[number.try_cast(kind).cast("string") for kind in ("decimal(38,18)", "decimal(38,0)")])
    # Spark writes a small decimal such as 0E-18 with an exponent.
    plain = F.when(digits.rlike("^-?0E"), F.lit("0")).otherwise(text.strip_fraction_zeros(digits))
    return F.when(is_number, F.coalesce(plain, number)).otherwise(as_text)


def posted_forms(records: DataFrame) -> DataFrame:
    """(record_id, ts, one trimmed text for each of ``FIELDS``) of every posted sign-up form; missing fields are ''."""
    posts = records.where((F.col("method") == "POST") & (F.col("path") == "/signup"))
    media = http.media_type(http.first_header(F.col("headers"), "Content-Type"))
    posts = posts.select("record_id", "ts", "query", "body", F.coalesce(media, F.lit("")).alias("media"))
    doc = payloads.parsed_object(F.col("body"))

    def value(name: str) -> Column:
        posted = F.when(F.col("media") == payloads.FORM_TYPE, http.form_field(F.col("body"), name))
        found = F.when(F.col("media") == payloads.JSON_TYPE, _json_text(doc, name)).otherwise(F.coalesce(posted, http.form_field(F.col("query"), name)))
        return F.coalesce(text.trim_unicode(found), F.lit("")).alias(name)

    return posts.select("record_id", "ts", *[value(name) for name in FIELDS])


def decide(forms: DataFrame, app_user: DataFrame, taken: int = 0) -> DataFrame:
    """(record_id, ts, username, email, tz, message, user_id) for each form of ``posted_forms``, without passwords.

    Accepted forms have no message and a new id, above ``taken`` and all stored ones.
    """
    needed = [F.col(name) == "" for name in FIELDS[:4]]
    static = F.when(needed[0] | needed[1] | needed[2] | needed[3], F.lit(MISSING)).when(F.col("password") != F.col("confirm_password"), F.lit(MISMATCH))
    forms = forms.select(
        "record_id",
        "ts",
        "username",
        "email",
        F.when(F.col("timezone") == "", F.lit(zones.DEFAULT_ZONE)).otherwise(F.col("timezone")).alias("tz"),
        static.alias("_static"),
        F.lower("email").alias("_email_key"),
        F.struct("ts", "record_id").alias("_place"),
    )
    stored_names = app_user.select("username", F.lit(True).alias("_name_stored")).distinct()
    stored_emails = app_user.select(F.lower("email").alias("_email_key"), F.lit(True).alias("_email_stored")).distinct()
    forms = forms.join(stored_names, "username", "left").join(stored_emails, "_email_key", "left")
    too_long = F.length("username") > accounts.USERNAME_MAX
    open_forms = forms.where(F.col("_static").isNull() & F.col("_name_stored").isNull() & F.col("_email_stored").isNull() & ~too_long)
    accepted = accounts.first_come(open_forms, "_place")
    names = accepted.select("username", F.col("_place").alias("_name_place"))
    emails = accepted.select("_email_key", F.col("_place").alias("_email_place"))
    message = (
        F.when(F.col("_static").isNotNull(), F.col("_static"))
        .when(F.col("_name_stored") | (F.col("_name_place") < F.col("_place")), F.lit(NAME_TAKEN))
        .when(too_long | F.col("_email_stored") | (F.col("_email_place") < F.col("_place")), F.lit(FAILED))
    )
    decided = forms.join(names, "username", "left").join(emails, "_email_key", "left").withColumn("message", message)
    new_id = ids.keyed_ids(F.col("record_id"), max(taken, ids.scalar_max(app_user, "id")), ids.scalar_min(forms, "record_id"))
    return decided.select("record_id", "ts", "username", "email", "tz", "message", F.when(F.col("message").isNull(), new_id).alias("user_id"))


def new_users(decided: DataFrame, forms: DataFrame, secret: str | None = None) -> DataFrame:
    """Accepted forms in the stored ``app_user`` shape, with scrypt hashes as 'scrypt$n$r$p$salt$hash'.

    Salts follow from a secret of the run and the record, so a task that is run
    again writes the same hash.
    """
    key = secret or secrets.token_hex(32)
    n, r, p = SCRYPT

    @F.pandas_udf("string")
    def hashed(passwords: pd.Series, salts: pd.Series) -> pd.Series:
        found = (hashlib.scrypt(word.encode(), salt=bytes.fromhex(salt), n=n, r=r, p=p, dklen=32).hex() for word, salt in zip(passwords, salts))
        return pd.Series([f"scrypt${n}${r}${p}${salt}${digest}" for salt, digest in zip(salts, found)], dtype=object)

    salt = F.substring(F.sha2(F.concat_ws(":", F.lit(key), F.lit("salt"), F.col("record_id").cast("string")), 256), 1, 32)
    accepted = decided.where("message is null").join(forms.select("record_id", "password"), "record_id")
    return accepted.select(
        F.col("user_id").alias("id"), "email", "tz", F.col("ts").alias("created_at"), "username", hashed("password", salt).alias("password_hash")
    )
