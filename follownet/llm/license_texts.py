"""Passages by which the full text of a license, or a part of it, is known.

They are spread over each license and stand in no other one listed here.
"""

NOTICES = {
    "AGPL-3.0": (
        "The GNU Affero General Public License is a free, copyleft license for software and other kinds of works, "
        "specifically designed to ensure cooperation with the community in the case of network server software.",
        "if you modify the Program, your modified version must prominently offer all users interacting with it remotely "
        "through a computer network (if your version supports such interaction) an opportunity to receive the "
        "Corresponding Source of your version",
    ),
    "Apache-2.0": (
        '"Legal Entity" shall mean the union of the acting entity and all other entities that control, are controlled '
        'by, or are under common control with that entity. For the purposes of this definition, "control" means (i) the '
        "power, direct or indirect, to cause the direction or management of such entity, whether by contract or "
        "otherwise, or (ii) ownership of fifty percent (50%) or more of the outstanding shares, or (iii) beneficial "
        "ownership of such entity.",
        '"Derivative Works" shall mean any work, whether in Source or Object form, that is based on (or derived from) '
        "the Work and for which the editorial revisions, annotations, elaborations, or other modifications represent, "
        "as a whole, an original work of authorship. For the purposes of this License, Derivative Works shall not "
        "include works that remain separable from, or merely link (or bind by name) to the interfaces of, the Work and "
        "Derivative Works thereof.",
        "(c) You must retain, in the Source form of any Derivative Works that You distribute, all copyright, patent, "
        "trademark, and attribution notices from the Source form of the Work, excluding those notices that do not "
        "pertain to any part of the Derivative Works; and",
        "7. Disclaimer of Warranty. Unless required by applicable law or agreed to in writing, Licensor provides the "
        'Work (and each Contributor provides its Contributions) on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS '
        "OF ANY KIND, either express or implied, including, without limitation, any warranties or conditions of TITLE, "
        "NON-INFRINGEMENT, MERCHANTABILITY, or FITNESS FOR A PARTICULAR PURPOSE. You are solely responsible for "
        "determining the appropriateness of using or redistributing the Work and assume any risks associated with Your "
        "exercise of permissions under this License.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See '
        "the License for the specific language governing permissions and limitations under the License.",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    "CC0-1.0": (
        "CREATIVE COMMONS CORPORATION IS NOT A LAW FIRM AND DOES NOT PROVIDE LEGAL SERVICES. DISTRIBUTION OF THIS "
        "DOCUMENT DOES NOT CREATE AN ATTORNEY-CLIENT RELATIONSHIP. CREATIVE COMMONS PROVIDES THIS INFORMATION ON AN "
        '"AS-IS" BASIS. CREATIVE COMMONS MAKES NO WARRANTIES REGARDING THE USE OF THIS DOCUMENT OR THE INFORMATION OR '
        "WORKS PROVIDED HEREUNDER, AND DISCLAIMS LIABILITY FOR DAMAGES RESULTING FROM THE USE OF THIS DOCUMENT OR THE "
        "INFORMATION OR WORKS PROVIDED HEREUNDER.",
        "The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related "
        'Rights (defined below) upon the creator and subsequent owner(s) (each and all, an "owner") of an original work '
        'of authorship and/or a database (each, a "Work").',
        "Certain owners wish to permanently relinquish those rights to a Work for the purpose of contributing to a "
        'commons of creative, cultural and scientific works ("Commons") that the public can reliably and without fear '
        "of later claims of infringement build upon, modify, incorporate in other works, reuse and redistribute as "
        "freely as possible in any form whatsoever and for any purposes, including without limitation commercial "
        "purposes. These owners may contribute to the Commons to promote the ideal of a free culture and the further "
        "production of creative, cultural and scientific works, or to gain reputation or greater distribution for their "
        "Work in part through the use and efforts of others.",
        "For these and/or other purposes and motivations, and without any expectation of additional consideration or "
        'compensation, the person associating CC0 with a Work (the "Affirmer"), to the extent that he or she is an '
        "owner of Copyright and Related Rights in the Work, voluntarily elects to apply CC0 to the Work and publicly "
        "distribute the Work under its terms, with knowledge of his or her Copyright and Related Rights in the Work and "
        "the meaning and intended legal effect of CC0 on those rights.",
        "1. Copyright and Related Rights. A Work made available under CC0 may be protected by copyright and related or "
        'neighboring rights ("Copyright and Related Rights"). Copyright and Related Rights include, but are not limited '
        "to, the following:",
    ),
    "GPL-1.0": (
        "b) cause the whole of any work that you distribute or publish, that in whole or in part contains the Program "
        "or any part thereof, either with or without modifications, to be licensed at no charge to all third parties "
        "under the terms of this General Public License (except that you may choose to grant warranty protection to "
        "some or all third parties, at your option).",
        "Source code for a work means the preferred form of the work for making modifications to it. For an executable "
        "file, complete source code means all the source code for all modules it contains; but, as a special exception, "
        "it need not include source code for modules which are standard libraries that accompany the operating system "
        "on which the executable file runs, or for standard header files or definitions files that accompany that "
        "operating system.",
        "Yoyodyne, Inc., hereby disclaims all copyright interest in the program `Gnomovision' (a program to direct "
        "compilers to make passes at assemblers) written by James Hacker.",
    ),
    "GPL-2.0": (
        "The licenses for most software are designed to take away your freedom to share and change it. By contrast, the "
        "GNU General Public License is intended to guarantee your freedom to share and change free software--to make "
        "sure the software is free for all its users. This General Public License applies to most of the Free Software "
        "Foundation's software and to any other program whose authors commit to using it. (Some other Free Software "
        "Foundation software is covered by the GNU Lesser General Public License instead.) You can apply it to your "
        "programs, too.",
        "b) You must cause any work that you distribute or publish, that in whole or in part contains or is derived "
        "from the Program or any part thereof, to be licensed as a whole at no charge to all third parties under the "
        "terms of this License.",
        "b) Accompany it with a written offer, valid for at least three years, to give any third party, for a charge no "
        "more than your cost of physically performing source distribution, a complete machine-readable copy of the "
        "corresponding source code, to be distributed under the terms of Sections 1 and 2 above on a medium customarily "
        "used for software interchange; or,",
    ),
    "GPL-3.0": (
        "We, the Free Software Foundation, use the GNU General Public License for most of our software; it applies also "
        "to any other work released this way by its authors.",
        "but the special requirements of the GNU Affero General Public License, section 13, concerning interaction "
        "through a network will apply to the combination as such.",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "LGPL-2.0": (
        "This license, the Library General Public License, applies to some specially designated Free Software "
        "Foundation software, and to any other libraries whose authors decide to use it. You can use it for your "
        "libraries, too.",
        "Most GNU software, including some libraries, is covered by the ordinary GNU General Public License, which was "
        "designed for utility programs. This license, the GNU Library General Public License, applies to certain "
        "designated libraries. This license is quite different from the ordinary one; be sure to read it in full, and "
        "don't assume that anything in it is the same as in the ordinary license.",
        "The reason we have a separate public license for some libraries is that they blur the distinction we usually "
        "make between modifying or adding to a program and simply using it. Linking a program with a library, without "
        "changing the library, is in some sense simply using the library, and is analogous to running a utility program "
        "or application program. However, in a textual and legal sense, the linked executable is a combined work, a "
        "derivative of the original library, and the ordinary General Public License treats it as such.",
        "Because of this blurred distinction, using the ordinary General Public License for libraries did not "
        "effectively promote software sharing, because most developers did not use the libraries. We concluded that "
        "weaker conditions might promote sharing better.",
        "However, unrestricted linking of non-free programs would deprive the users of those programs of all benefit "
        "from the free status of the libraries themselves. This Library General Public License is intended to permit "
        "developers of non-free programs to use free libraries, while preserving your freedom as a user of such "
        "programs to change the free libraries that are incorporated in them. (We have not seen how to achieve this as "
        "regards changes in header files, but we have achieved it as regards changes in the actual functions of the "
        "Library.) The hope is that this will lead to faster development of free libraries.",
    ),
    "LGPL-2.1": (
        "[This is the first released version of the Lesser GPL. It also counts as the successor of the GNU Library "
        "Public License, version 2, hence the version number 2.1.]",
        "To protect each distributor, we want to make it very clear that there is no warranty for the free library. "
        "Also, if the library is modified by someone else and passed on, the recipients should know that what they have "
        "is not the original version, so that the original author's reputation will not be affected by problems that "
        "might be introduced by others.",
        "When a program is linked with a library, whether statically or using a shared library, the combination of the "
        "two is legally speaking a combined work, a derivative of the original library. The ordinary General Public "
        "License therefore permits such linking only if the entire combination fits its criteria of freedom. The Lesser "
        "General Public License permits more lax criteria for linking other code with the library.",
        "In other cases, permission to use a particular library in non-free programs enables a greater number of people "
        "to use a large body of free software. For example, permission to use the GNU C Library in non-free programs "
        "enables many more people to use the whole GNU operating system, as well as its variant, the GNU/Linux "
        "operating system.",
        "b) Use a suitable shared library mechanism for linking with the Library. A suitable mechanism is one that (1) "
        "uses at run time a copy of the library already present on the user's computer system, rather than copying "
        "library functions into the executable, and (2) will operate properly with a modified version of the library, "
        "if the user installs one, as long as the modified version is interface-compatible with the version that the "
        "work was made with.",
    ),
    "LGPL-3.0": (
        "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of "
        "the GNU General Public License, supplemented by the additional permissions listed below.",
        'A "Combined Work" is a work produced by combining or linking an Application with the Library. The particular '
        'version of the Library with which the Combined Work was made is also called the "Linked Version".',
        "If you modify a copy of the Library, and, in your modifications, a facility refers to a function or data to be "
        "supplied by an Application that uses the facility (other than as an argument passed when the facility is "
        "invoked), then you may convey a copy of the modified version:",
        "c) For a Combined Work that displays copyright notices during execution, include the copyright notice for the "
        "Library among these notices, as well as a reference directing the user to the copies of the GNU GPL and this "
        "license document.",
        "If the Library as you received it specifies that a proxy can decide whether future versions of the GNU Lesser "
        "General Public License shall apply, that proxy's public statement of acceptance of any version is permanent "
        "authorization for you to choose that version for the Library.",
    ),
    "MIT": (
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
        "of the Software",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    "MPL-1.1": (
        '1.2. "Contributor Version" means the combination of the Original Code, prior Modifications used by a '
        "Contributor, and the Modifications made by that particular Contributor.",
        "(b) under Patents Claims infringed by the making, using or selling of Original Code, to make, have made, use, "
        "practice, sell, and offer for sale, and/or otherwise dispose of the Original Code (or portions thereof).",
        "(b) Contributor APIs. If Contributor's Modifications include an application programming interface and "
        "Contributor has knowledge of patent licenses which are reasonably necessary to implement that API, Contributor "
        "must also include this information in the LEGAL file.",
        "(b) any software, hardware, or device, other than such Participant's Contributor Version, directly or "
        "indirectly infringes any patent, then any rights granted to You by such Participant under Sections 2.1(b) and "
        "2.2(b) are revoked effective as of the date You first made, used, sold, distributed, or had made, "
        "Modifications made by that Participant.",
        "[NOTE: The text of this Exhibit A may differ slightly from the text of the notices in the Source Code files of "
        "the Original Code. You should use the text of this Exhibit A rather than the text found in the Original Code "
        "Source Code for Your Modifications.]",
    ),
    "MPL-2.0": (
        '1.4. "Covered Software" means Source Code Form to which the initial Contributor has attached the notice in '
        "Exhibit A, the Executable Form of such Source Code Form, and Modifications of such Source Code Form, in each "
        "case including portions thereof.",
        "(b) under Patent Claims of such Contributor to make, use, sell, offer for sale, have made, import, and "
        "otherwise transfer either its Contributions or its Contributor Version.",
        "All distribution of Covered Software in Source Code Form, including any Modifications that You create or to "
        "which You contribute, must be under the terms of this License. You must inform recipients that the Source Code "
        "Form of the Covered Software is governed by the terms of this License, and how they can obtain a copy of this "
        "License. You may not attempt to alter or restrict the recipients' rights in the Source Code Form.",
        "Any litigation relating to this License may be brought only in the courts of a jurisdiction where the "
        "defendant maintains its principal place of business and such litigation shall be governed by laws of that "
        "jurisdiction, without reference to its conflict-of-law provisions. Nothing in this Section shall prevent a "
        "party's ability to bring cross-claims or counter-claims.",
        "If it is not possible or desirable to put the notice in a particular file, then You may include the notice in "
        "a location (such as a LICENSE file in a relevant directory) where a recipient would be likely to look for such "
        "a notice.",
    ),
    "NCSA": (
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions: "
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimers.",
    ),
    "OFL-1.1": (
        "The goals of the Open Font License (OFL) are to stimulate worldwide development of collaborative font projects, "
        "to support the font creation efforts of academic and linguistic communities, and to provide a free and open "
        "framework in which fonts may be shared and improved in partnership with others.",
    ),
    "Unicode-3.0": (
        'any person obtaining a copy of data files and any associated documentation (the "Data Files") or software and '
        'any associated documentation (the "Software") to deal in the Data Files or Software without restriction',
    ),
}

#: Licenses whose text takes over passages of a more general one, which is not meant then.
BORROWED = {"MIT": ("NCSA", "OFL-1.1", "Unicode-3.0")}
