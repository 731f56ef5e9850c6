"""Maintain the subscriber table and build recipient lists from it."""

from pennantry.plans.subscribers.mailing import recipient_batches, recipients
from pennantry.plans.subscribers.table import email_list_insert, email_list_upsert

__all__ = ["email_list_insert", "email_list_upsert", "recipient_batches", "recipients"]
