"""Ready-made read-only reports over a folder holding the forum tables.

Each function takes a session and the folder with one Parquet file per table,
and returns a lazy DataFrame. The fixed arguments (question 1, user 1, the
sample name and predicate, top ten) are the standard report parameters; the
operators in :mod:`agora.operators` take any value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agora.operators import answerers, checks, digests, filters, history, metrics, relations, search, titles, trends
from agora.schema import QUESTION_SAVES, QUESTION_SUBMISSIONS, REACTIONS, REPLY_SUBMISSIONS, USER_SAVES
from agora.sources.tables import read_batch, read_forum, scan_forum, table_path

SAMPLE_FNAME = "Kavrin"
SAMPLE_LNAME = "Tolmaray"
SAMPLE_PREDICATE = "author_id = 1 OR title IS NULL"
TOP = 10


def _saves(spark: SparkSession, folder: str) -> DataFrame:
    return read_batch(spark, table_path(folder, USER_SAVES), USER_SAVES)


# Lookups and filters --------------------------------------------------------


def scan_all(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of the five tables."""
    return scan_forum(read_forum(spark, folder))


def find_by_id(spark: SparkSession, folder: str) -> DataFrame:
    return filters.find_by_id(read_forum(spark, folder).questions, 1)


def where_equals(spark: SparkSession, folder: str) -> DataFrame:
    users = read_forum(spark, folder).users
    return filters.where_equals(users, {"fname": SAMPLE_FNAME, "lname": SAMPLE_LNAME})


def where_expr(spark: SparkSession, folder: str) -> DataFrame:
    return filters.where_expr(read_forum(spark, folder).questions, SAMPLE_PREDICATE)


def find_by_fields(spark: SparkSession, folder: str) -> DataFrame:
    users = read_forum(spark, folder).users
    return filters.find_by_fields(users, ["fname", "lname"], _saves(spark, folder))


def find_by_name(spark: SparkSession, folder: str) -> DataFrame:
    return filters.find_by_name(read_forum(spark, folder).users, SAMPLE_FNAME, SAMPLE_LNAME)


def find_by_name_batch(spark: SparkSession, folder: str) -> DataFrame:
    return filters.find_by_name_batch(read_forum(spark, folder).users, _saves(spark, folder))


def questions_by_author(spark: SparkSession, folder: str) -> DataFrame:
    return filters.questions_by_author(read_forum(spark, folder).questions, 1)


def replies_by_user(spark: SparkSession, folder: str) -> DataFrame:
    return filters.replies_by_user(read_forum(spark, folder).replies, 1)


def replies_by_question(spark: SparkSession, folder: str) -> DataFrame:
    return filters.replies_by_question(read_forum(spark, folder).replies, 1)


# Relationships --------------------------------------------------------------


def followers_for_question(spark: SparkSession, folder: str) -> DataFrame:
    f = read_forum(spark, folder)
    return relations.followers_for_question(f.users, f.follows, 1)


def followed_questions_for_user(spark: SparkSession, folder: str) -> DataFrame:
    f = read_forum(spark, folder)
    return relations.followed_questions_for_user(f.questions, f.follows, 1)


def likers_for_question(spark: SparkSession, folder: str) -> DataFrame:
    f = read_forum(spark, folder)
    return relations.likers_for_question(f.users, f.likes, 1)


def liked_questions_for_user(spark: SparkSession, folder: str) -> DataFrame:
    f = read_forum(spark, folder)
    return relations.liked_questions_for_user(f.users, f.questions, f.likes, 1)


def authored_questions(spark: SparkSession, folder: str) -> DataFrame:
    f = read_forum(spark, folder)
    return relations.authored_questions(f.users, f.questions)


def authored_replies(spark: SparkSession, folder: str) -> DataFrame:
    f = read_forum(spark, folder)
    return relations.authored_replies(f.users, f.replies)


def followed_questions(spark: SparkSession, folder: str) -> DataFrame:
    f = read_forum(spark, folder)
    return relations.followed_questions(f.users, f.follows, f.questions)


def liked_questions(spark: SparkSession, folder: str) -> DataFrame:
    f = read_forum(spark, folder)
    return relations.liked_questions(f.users, f.likes, f.questions)


def question_author(spark: SparkSession, folder: str) -> DataFrame:
    f = read_forum(spark, folder)
    return relations.question_author(f.questions, f.users)


def question_replies(spark: SparkSession, folder: str) -> DataFrame:
    f = read_forum(spark, folder)
    return relations.question_replies(f.questions, f.replies)


def question_followers(spark: SparkSession, folder: str) -> DataFrame:
    f = read_forum(spark, folder)
    return relations.question_followers(f.questions, f.follows, f.users)


def question_likers(spark: SparkSession, folder: str) -> DataFrame:
    f = read_forum(spark, folder)
    return relations.question_likers(f.questions, f.likes, f.users)


def reply_author(spark: SparkSession, folder: str) -> DataFrame:
    f = read_forum(spark, folder)
    return relations.reply_author(f.replies, f.users)


def reply_question(spark: SparkSession, folder: str) -> DataFrame:
    f = read_forum(spark, folder)
    return relations.reply_question(f.replies, f.questions)


def parent_reply(spark: SparkSession, folder: str) -> DataFrame:
    f = read_forum(spark, folder)
    return relations.parent_reply(f.replies, f.replies)


def child_replies(spark: SparkSession, folder: str) -> DataFrame:
    f = read_forum(spark, folder)
    return relations.child_replies(f.replies, f.replies)


# Metrics and leaderboards ---------------------------------------------------


def num_likes_for_question(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.num_likes_for_question(read_forum(spark, folder).likes, 1)


def num_likes(spark: SparkSession, folder: str) -> DataFrame:
    f = read_forum(spark, folder)
    return metrics.num_likes(f.questions, f.likes)


def average_karma(spark: SparkSession, folder: str) -> DataFrame:
    f = read_forum(spark, folder)
    return metrics.average_karma(f.users, f.questions, f.likes)


def author_like_totals(spark: SparkSession, folder: str) -> DataFrame:
    f = read_forum(spark, folder)
    return metrics.author_like_totals(f.questions, f.likes)


def most_liked(spark: SparkSession, folder: str) -> DataFrame:
    f = read_forum(spark, folder)
    return metrics.most_liked(f.questions, f.likes, TOP)


def most_followed(spark: SparkSession, folder: str) -> DataFrame:
    f = read_forum(spark, folder)
    return metrics.most_followed(f.questions, f.follows, TOP)


def most_liked_with_authors(spark: SparkSession, folder: str) -> DataFrame:
    f = read_forum(spark, folder)
    return metrics.most_liked_with_authors(f.users, f.questions, f.likes, TOP)


def most_followed_with_authors(spark: SparkSession, folder: str) -> DataFrame:
    f = read_forum(spark, folder)
    return metrics.most_followed_with_authors(f.users, f.questions, f.follows, TOP)


def karma_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    f = read_forum(spark, folder)
    return metrics.karma_leaderboard(f.users, f.questions, f.likes, TOP)


def top_repliers(spark: SparkSession, folder: str) -> DataFrame:
    f = read_forum(spark, folder)
    return metrics.top_repliers(f.users, f.replies, TOP)


def top_reply_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.top_reply_pairs(read_forum(spark, folder).replies, 100)


def user_reply_reach(spark: SparkSession, folder: str) -> DataFrame:
    f = read_forum(spark, folder)
    return metrics.user_reply_reach(f.users, f.replies)


def user_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    f = read_forum(spark, folder)
    return metrics.user_activity_summary(f.users, f.questions, f.replies, f.follows, f.likes)


def question_engagement_summary(spark: SparkSession, folder: str) -> DataFrame:
    f = read_forum(spark, folder)
    return metrics.question_engagement_summary(f.questions, f.replies, f.follows, f.likes)


def question_participants(spark: SparkSession, folder: str) -> DataFrame:
    f = read_forum(spark, folder)
    return metrics.question_participants(f.questions, f.replies, f.follows, f.likes)


def self_likes(spark: SparkSession, folder: str) -> DataFrame:
    f = read_forum(spark, folder)
    return metrics.self_likes(f.questions, f.likes)


def repeated_likes(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.repeated_edges(read_forum(spark, folder).likes, "like_rows", "first_like_id")


def repeated_follows(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.repeated_edges(read_forum(spark, folder).follows, "follow_rows", "first_follow_id")


def followed_and_liked(spark: SparkSession, folder: str) -> DataFrame:
    f = read_forum(spark, folder)
    return metrics.followed_and_liked(f.follows, f.likes)


def unanswered_questions(spark: SparkSession, folder: str) -> DataFrame:
    f = read_forum(spark, folder)
    return metrics.unanswered_questions(f.questions, f.replies)


def users_without_questions(spark: SparkSession, folder: str) -> DataFrame:
    f = read_forum(spark, folder)
    return metrics.users_without_questions(f.users, f.questions)


def full_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.full_name_collisions(read_forum(spark, folder).users)


def cross_question_replies(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.cross_question_replies(read_forum(spark, folder).replies)


def reply_notification_counts(spark: SparkSession, folder: str) -> DataFrame:
    f = read_forum(spark, folder)
    return metrics.reply_notification_counts(f.users, f.replies, f.follows)


# Integrity ------------------------------------------------------------------


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_primary_key(read_forum(spark, folder))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_not_null(read_forum(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_foreign_keys(read_forum(spark, folder))


def validate_forum_integrity(spark: SparkSession, folder: str) -> DataFrame:
    return checks.validate_forum_integrity(read_forum(spark, folder))


# Trends and suggestions -------------------------------------------------------


def trending_questions(spark: SparkSession, folder: str) -> DataFrame:
    reactions = read_batch(spark, table_path(folder, REACTIONS), REACTIONS)
    return trends.trending_questions(read_forum(spark, folder).questions, reactions, n=TOP)


def search_questions(spark: SparkSession, folder: str) -> DataFrame:
    """The ten threads that best match the words of each submitted title."""
    f = read_forum(spark, folder)
    submissions = read_batch(spark, table_path(folder, QUESTION_SUBMISSIONS), QUESTION_SUBMISSIONS)
    return search.search_questions(f.questions, f.replies, submissions)


def question_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every question and the likes and follows it drew while it stood."""
    saves, reactions = (read_batch(spark, table_path(folder, name), name) for name in (QUESTION_SAVES, REACTIONS))
    return history.question_history(read_forum(spark, folder).questions, saves, reactions)


def suggest_existing_questions(spark: SparkSession, folder: str) -> DataFrame:
    submissions = read_batch(spark, table_path(folder, QUESTION_SUBMISSIONS), QUESTION_SUBMISSIONS)
    return titles.suggest_existing_questions(read_forum(spark, folder).questions, submissions)


def rank_answerers(spark: SparkSession, folder: str) -> DataFrame:
    f = read_forum(spark, folder)
    return answerers.rank_answerers(f.users, f.questions, f.replies)


def follower_digest(spark: SparkSession, folder: str) -> DataFrame:
    """What the waiting replies bring to each follower of a question."""
    submissions = read_batch(spark, table_path(folder, REPLY_SUBMISSIONS), REPLY_SUBMISSIONS)
    return digests.follower_digest(read_forum(spark, folder), submissions)
