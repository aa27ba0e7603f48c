"""Analysis of the messages exchanged between users and the bot."""
