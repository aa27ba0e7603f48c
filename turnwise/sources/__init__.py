"""Readers for the bot's database and for the landed responses of its reporting API."""
