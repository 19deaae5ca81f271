"""Common given names of the languages most texts are in, by script and gender; each name stands once."""

from __future__ import annotations

GIVEN_NAMES = {
    ("latin", "f"): """
        Margaret Jennifer Elizabeth Barbara Patricia Claudia Monika Isabelle Camille Carmen Gabriela Lucía Mary Linda Susan Jessica Sarah
        Karen Lisa Nancy Betty Sandra Ashley Emily Kimberly Donna Michelle Carol Amanda Melissa Deborah Stephanie Rebecca Sharon Laura
        Cynthia Dorothy Amy Kathleen Angela Shirley Emma Brenda Pamela Nicole Anna Samantha Katherine Christine Debra Rachel Carolyn Janet
        Catherine Maria Heather Diane Ruth Julie Olivia Joyce Virginia Victoria Kelly Lauren Christina Joan Evelyn Judith Megan Andrea
        Cheryl Hannah Jacqueline Martha Gloria Teresa Ann Sara Madison Frances Kathryn Janice Jean Alice Abigail Julia Judy Sophia Grace
        Denise Amber Doris Marilyn Danielle Beverly Isabella Theresa Diana Natalie Brittany Charlotte Marie Kayla Alexis Lori Jane Helen
        Ellen Lucy Sophie Chloe Eva Irene Anne Ursula Petra Sabine Renate Helga Karin Brigitte Ingrid Erika Gisela Susanne Birgit
        Katharina Heike Martina Angelika Silke Anja Kerstin Gabriele Christa Hildegard Elke Nadine Tanja Ulrike Lena Leonie Johanna
        Franziska Greta Heidi Nathalie Sylvie Monique Françoise Martine Valérie Hélène Aurélie Céline Élodie Émilie Léa Manon Chantal
        Véronique Sandrine Stéphanie Jeanne Amélie Florence Juliette Inès Margaux Delphine Corinne Élise Mathilde María Ana Josefa Isabel
        Dolores Pilar Cristina Rosa Antonia Marta Elena Mercedes Raquel Rocío Silvia Beatriz Lorena Sofía Paula Alejandra Daniela
        Valentina Ximena Guadalupe Juana Luisa Verónica Mónica Inés Esperanza Alba Nuria Natalia Fatima Aisha Giulia Francesca Chiara
        Agnieszka Katarzyna
    """.split(),
    ("latin", "m"): """
        Michael William Robert Joseph Matthew Wolfgang Jürgen François Guillaume Miguel Rodrigo Felipe James John David Richard Thomas
        Charles Christopher Daniel Anthony Mark Donald Steven Paul Andrew Joshua Kenneth Kevin Brian George Timothy Ronald Edward Jason
        Jeffrey Ryan Jacob Gary Nicholas Eric Jonathan Stephen Larry Justin Scott Brandon Benjamin Samuel Gregory Alexander Patrick Frank
        Raymond Jack Dennis Jerry Tyler Aaron Jose Adam Nathan Henry Douglas Zachary Peter Kyle Noah Ethan Jeremy Walter Christian Keith
        Roger Terry Austin Sean Gerald Carl Harold Dylan Arthur Lawrence Jordan Jesse Bryan Billy Bruce Gabriel Joe Logan Alan Juan Albert
        Willie Elijah Wayne Randy Vincent Mason Roy Ralph Bobby Russell Bradley Philip Eugene Oliver Harry Simon Martin Ian Colin Graham
        Tom Tim Jim Mike Steve Ben Luke Oscar Leo Hans Klaus Günter Günther Helmut Horst Dieter Werner Manfred Gerhard Heinz Karl Uwe
        Bernd Stefan Andreas Matthias Jörg Jens Torsten Thorsten Markus Sebastian Florian Tobias Felix Lukas Jonas Maximilian Moritz
        Friedrich Heinrich Johannes Otto Rainer Ralf Sven Ulrich Jan Pierre Michel Jacques Philippe Alain Bernard Nicolas Christophe
        Laurent Frédéric Stéphane Olivier Julien Sébastien Thierry Pascal Éric Antoine Maxime Alexandre Mathieu Hugo Lucas Louis Gérard
        André Yves Rémi Benoît Étienne Jérôme Marcel Henri Luc Marc Didier Gilles Antonio José Manuel Francisco Javier Jesús Carlos
        Alejandro Rafael Pedro Ángel Pablo Sergio Fernando Jorge Luis Alberto Álvaro Diego Adrián Raúl Enrique Ramón Vicente Iván Rubén
        Óscar Andrés Joaquín Eduardo Roberto Ricardo Mario Ignacio Salvador Emilio Julio Tomás Martín Mateo Santiago Mohammed Muhammad
        Ahmed Ali Omar Giuseppe Giovanni Marco Luca Piotr Krzysztof
    """.split(),
    ("cyrillic", "f"): """
        Ольга Татьяна Светлана Наталья Екатерина Людмила Анна Мария Елена Ирина Юлия Анастасия Дарья Галина Валентина Надежда Любовь
        Марина Вера Ксения Полина Софья Виктория Алина Оксана Лариса Тамара Нина Зинаида Евгения
    """.split(),
    ("cyrillic", "m"): """
        Дмитрий Сергей Владимир Николай Михаил Андрей Александр Алексей Иван Евгений Юрий Виктор Игорь Олег Павел Анатолий Борис
        Константин Максим Роман Антон Артём Кирилл Денис Илья Василий Пётр Григорий Валерий Вячеслав Никита Егор
    """.split(),
}
#: By first letter, what follows it in each name; longer names come first.
BY_LETTER: dict[str, list[str]] = {}
for _name in sorted((name for names in GIVEN_NAMES.values() for name in names), key=len, reverse=True):
    BY_LETTER.setdefault(_name[0], []).append(_name[1:])
